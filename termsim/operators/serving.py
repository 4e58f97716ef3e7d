"""Answering many query terms at once, and curated-label reports.

``top_k_answers`` gives every query term the first ``k`` rows of its
similarity ranking without building a query-by-candidate product:

1. one tokenizing pass gives the unit vectors of entity and query terms;
2. ``nearest_terms`` finds each query's best candidates, summing scores over
   the documents that both are in;
3. a ranking continues past the candidates that share a document with 0.0
   scores (by term) and then NULL scores (zero vectors, by term). Only the
   ``k + 10`` smallest candidates of each kind can ever be needed, so those two
   short lists (one bounded array, computed once as a scalar subquery) are
   unnested for every query, instead of pairing every query with every
   candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.functions.text import is_entity, strip_whitespace
from termsim.operators.corpus import corpus_size, term_counts, term_totals
from termsim.operators.neighbours import entity_vectors, nearest_terms
from termsim.operators.ranking import top_k_per_group
from termsim.operators.similarity import rounded_score
from termsim.operators.weights import tf_parts
from termsim.sources.shared import stored

#: The term that jobs rank when they are given none and the corpus can answer it.
PREFERRED_QUERY = "gene_egfr+_gene"


def _idf(df_col: str, n_docs: F.Column) -> F.Column:
    return F.log10(n_docs / F.col(df_col))


def asked_terms(queries: DataFrame) -> DataFrame:
    """``(term)``: the distinct terms that ``queries`` name in ``query_term``."""
    return queries.select(F.col("query_term").alias("term")).where("term IS NOT NULL").distinct()


def top_k_answers(
    lines: DataFrame,
    queries: DataFrame,
    k: int = 10,
    drop_self_and_nulls: bool = False,
    vectors: DataFrame | None = None,
) -> DataFrame:
    """``(query_term, rank_no, term, similarity)``: the first ``k`` ranked rows per query.

    The order is that of a single ranking: similarity descending, NULLs
    last, ties by term. With ``drop_self_and_nulls`` the query itself and
    NULL scores are removed before taking the first ``k``. ``vectors`` are the
    stored ``entity_vectors`` of at least these queries, if there are any yet.
    """
    asked = asked_terms(queries)
    weighed = stored(entity_vectors(lines, asked), "asked-vectors") if vectors is None else vectors
    terms = weighed.select("term", "has_vector").distinct()
    found = terms.join(asked, "term", "left_semi").select(F.col("term").alias("query_term"), "has_vector")
    candidates = terms.where(is_entity("term"))
    nearest = nearest_terms(weighed.where("has_vector").drop("has_vector"), asked, candidates.select("term"), k)
    scores = stored(nearest.drop("rank_no"), "nearest-terms").unionByName(
        found.select("query_term", F.col("query_term").alias("term"), F.when(F.col("has_vector"), 1.0).alias("similarity"))
    )
    # The smallest candidates by term, per kind of filler score. Bounded
    # lists, so attaching them to every query is a bounded broadcast.
    fill = k + 10
    fill_terms = (
        candidates.where("has_vector")
        .orderBy("term")
        .limit(fill)
        .unionByName(candidates.where("NOT has_vector").orderBy("term").limit(fill))
        .agg(F.collect_list(F.struct("term", F.col("has_vector").alias("scored"))))
        .scalar()
    )
    filler = (
        found.select("query_term", "has_vector", F.inline(fill_terms))
        .select("query_term", "term", F.when(F.col("has_vector") & F.col("scored"), 0.0).alias("similarity"))
        .join(scores.select("query_term", "term"), ["query_term", "term"], "left_anti")
    )
    rows = scores.unionByName(filler)
    if drop_self_and_nulls:
        rows = rows.where(
            (F.col("term") != F.col("query_term")) & F.col("similarity").isNotNull()
        )
    return top_k_per_group(
        rows,
        ["query_term"],
        [F.desc_nulls_last("similarity"), F.asc("term")],
        k,
        spread_by=F.col("term"),
    ).select("query_term", "rank_no", "term", "similarity")


def popular_request_terms(requests: DataFrame) -> DataFrame:
    """How often each query term is requested, by how many requesters, and when."""
    return (
        requests.where(F.col("query_term").isNotNull())
        .groupBy("query_term")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.countDistinct("requester").alias("n_requesters"),
            F.min("requested_at").alias("first_requested"),
            F.max("requested_at").alias("last_requested"),
        )
    )


def query_parameters(lines: DataFrame, requests: DataFrame, preferred: str = PREFERRED_QUERY) -> DataFrame:
    """One row: the query term and the cut-off moments for jobs that are given none.

    ``query_term`` is ``preferred`` if it can be answered, else the most
    requested term that can (ties by term), NULL if there is none. A term can be
    answered if ``request_validation`` finds nothing wrong with it.
    ``cutoff_after`` is the last arrival and ``cutoff_before`` the moment halfway
    between first and last, rounded down to a microsecond.
    """
    term = F.col("term")
    asked = (
        requests.select(F.col("query_term").alias("term"), F.lit(1).alias("n"))
        .unionByName(lines.sparkSession.range(1).select(F.lit(preferred).alias("term"), F.lit(0).alias("n")))
        .where((term != "") & (strip_whitespace(term) == term))
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    doc_freq = (
        term_counts(lines, also=asked)
        .join(asked, "term", "left_semi")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    answerable = asked.join(doc_freq, "term").where(F.col("doc_freq") != corpus_size(lines).scalar())
    chosen = answerable.orderBy(F.desc(term == preferred), F.desc("n"), F.asc("term")).limit(1).select("term")
    first, last = F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))
    return lines.agg(
        (first + F.floor((last - first) / F.lit(2)).cast("long")).alias("before"), last.alias("after")
    ).select(
        chosen.scalar().alias("query_term"),
        F.timestamp_micros("before").alias("cutoff_before"),
        F.timestamp_micros("after").alias("cutoff_after"),
    )


def request_validation(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify each request before ranking.

    ``status`` is the first of ``null``, ``empty``, ``padded`` (surrounding
    whitespace), ``absent`` (no line has the term), ``zero_vector`` (in as
    many documents as there are lines) and ``ok``.
    """
    asked = asked_terms(requests)
    df = (
        term_counts(lines, also=asked)
        .join(asked, "term", "left_semi")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    n_docs = corpus_size(lines).select("n_docs").scalar()
    return judged_requests(requests, df.select("term", (F.col("doc_freq") != n_docs).alias("has_vector")))


def judged_requests(requests: DataFrame, found: DataFrame) -> DataFrame:
    """``request_validation`` from ``(term, has_vector)`` of the asked terms that lines have."""
    q = F.col("query_term")
    joined = requests.join(found, requests["query_term"] == found["term"], "left")
    return joined.select(
        "request_id",
        "query_term",
        F.when(q.isNull(), F.lit("null"))
        .when(q == "", F.lit("empty"))
        .when(strip_whitespace(q) != q, F.lit("padded"))
        .when(F.col("has_vector").isNull(), F.lit("absent"))
        .when(~F.col("has_vector"), F.lit("zero_vector"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        F.when(q.isNotNull(), is_entity(q)).alias("is_entity"),
    )


def fold_term(s: F.Column) -> F.Column:
    """Whitespace trimmed, trailing commas and full stops removed, lower-cased."""
    return F.lower(F.regexp_replace(strip_whitespace(s), r"[,.]+\z", ""))


def request_term_repair(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Corpus terms that a request probably meant when its term matches nothing."""
    vocab = term_totals(lines)
    unmatched = (
        requests.where(F.col("query_term").isNotNull())
        .join(vocab.select(F.col("term").alias("query_term")), "query_term", "left_anti")
        .select("request_id", "query_term", fold_term(F.col("query_term")).alias("key"))
        .where(F.col("key") != "")
    )
    keyed = vocab.select("term", "occurrences", fold_term(F.col("term")).alias("key")).where(
        F.col("key") != ""
    )
    return unmatched.join(keyed, "key").select(
        "request_id",
        "query_term",
        F.col("term").alias("suggestion"),
        "occurrences",
        is_entity("term").alias("is_entity"),
    )


def unordered_pairs(labels: DataFrame) -> DataFrame:
    """Labels with ``term_a <= term_b`` (binary order), whichever way they were entered."""
    return labels.select(
        F.least("term_a", "term_b").alias("term_a"),
        F.greatest("term_a", "term_b").alias("term_b"),
        "related",
        "curator",
        "labeled_at",
        "label_id",
    )


def pair_verdicts(labels: DataFrame) -> DataFrame:
    """``(term_a, term_b, n_judgements, verdict)``: latest non-NULL judgement per pair."""
    latest = F.max(
        F.when(
            F.col("related").isNotNull(),
            F.struct("labeled_at", "label_id", "related"),
        )
    )
    return (
        unordered_pairs(labels)
        .groupBy("term_a", "term_b")
        .agg(F.count(F.lit(1)).alias("n_judgements"), latest.alias("latest"))
        .select("term_a", "term_b", "n_judgements", F.col("latest.related").alias("verdict"))
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Pairs judged both related and unrelated, with vote and curator counts."""
    return (
        unordered_pairs(labels)
        .groupBy("term_a", "term_b")
        .agg(
            F.count(F.when(F.col("related"), F.lit(1))).alias("n_true"),
            F.count(F.when(~F.col("related"), F.lit(1))).alias("n_false"),
            F.count(F.when(F.col("related").isNull(), F.lit(1))).alias("n_unsure"),
            F.countDistinct("curator").alias("n_curators"),
        )
        .where((F.col("n_true") > 0) & (F.col("n_false") > 0))
    )


def label_pair_similarity(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Every curated pair with its verdict, exact similarity and shared documents."""
    verdicts = pair_verdicts(labels)
    terms = (
        verdicts.select(F.col("term_a").alias("term"))
        .unionByName(verdicts.select(F.col("term_b").alias("term")))
        .distinct()
    )
    pairs, docs = tf_parts(lines, also=terms)
    n_docs = corpus_size(lines).select("n_docs").scalar()
    tf = (
        pairs.join(terms, "term", "left_semi")
        .join(docs, "doc_id")
        .select("doc_id", "term", (F.col("term_count") / F.col("doc_len")).alias("tf"))
    )
    stats = (
        tf.groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"), F.sum(F.col("tf") * F.col("tf")).alias("sq"))
        .select(
            "term",
            _idf("df", n_docs).alias("idf"),
            (_idf("df", n_docs) * F.sqrt("sq")).alias("norm"),
        )
    )
    a = tf.select(F.col("term").alias("term_a"), "doc_id", F.col("tf").alias("tf_a"))
    b = tf.select(F.col("term").alias("term_b"), "doc_id", F.col("tf").alias("tf_b"))
    shared = (
        verdicts.select("term_a", "term_b")
        .join(a, "term_a")
        .join(b, ["term_b", "doc_id"])
        .groupBy("term_a", "term_b")
        .agg(
            F.sum(F.col("tf_a") * F.col("tf_b")).alias("tf_dot"),
            F.count(F.lit(1)).alias("shared_docs"),
        )
    )
    sa = stats.select(F.col("term").alias("term_a"), F.col("idf").alias("idf_a"),
                      F.col("norm").alias("norm_a"))
    sb = stats.select(F.col("term").alias("term_b"), F.col("idf").alias("idf_b"),
                      F.col("norm").alias("norm_b"))
    dot = F.col("idf_a") * F.col("idf_b") * F.coalesce(F.col("tf_dot"), F.lit(0.0))
    return (
        verdicts.join(shared, ["term_a", "term_b"], "left")
        .join(sa, "term_a", "left")
        .join(sb, "term_b", "left")
        .select(
            "term_a",
            "term_b",
            "n_judgements",
            "verdict",
            rounded_score(F.try_divide(dot, F.col("norm_a") * F.col("norm_b"))).alias(
                "similarity"
            ),
            F.coalesce(F.col("shared_docs"), F.lit(0)).cast("long").alias("shared_docs"),
        )
    )


def ranking_precision_at_k(lines: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """Per labelled query term: how many of its top ``k`` terms curators called related."""
    verdicts = pair_verdicts(labels).where(F.col("verdict"))
    queries = (
        verdicts.select(F.col("term_a").alias("query_term"))
        .unionByName(verdicts.select(F.col("term_b").alias("query_term")))
        .distinct()
    )
    top = top_k_answers(lines, queries, k, drop_self_and_nulls=True)
    related = verdicts.select(
        F.col("term_a").alias("x"), F.col("term_b").alias("y")
    ).withColumn("hit", F.lit(1))
    hits = top.join(
        related,
        (F.least("query_term", "term") == F.col("x"))
        & (F.greatest("query_term", "term") == F.col("y")),
        "left",
    )
    named = queries.select(F.col("query_term").alias("term"))
    in_corpus = (
        term_counts(lines, also=named)
        .join(named, "term", "left_semi")
        .select(F.col("term").alias("query_term"))
        .distinct()
    )
    per_query = hits.groupBy("query_term").agg(
        F.count(F.lit(1)).cast("int").alias("n_top"),
        F.count("hit").cast("int").alias("hits"),
    )
    return (
        in_corpus.join(per_query, "query_term", "left")
        .select(
            "query_term",
            F.coalesce("n_top", F.lit(0)).alias("n_top"),
            F.coalesce("hits", F.lit(0)).alias("hits"),
        )
        .withColumn(
            "precision_at_k",
            F.when(F.col("n_top") > 0, F.col("hits") / F.col("n_top")),
        )
    )


def request_answers_top_k(lines: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Each request's first ``k`` ranked terms for its query term."""
    answers = top_k_answers(lines, requests.select("query_term"), k)
    return requests.select("request_id", "query_term").join(answers, "query_term").select(
        "request_id", "rank_no", "term", "similarity"
    )


