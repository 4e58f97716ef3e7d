"""TF-IDF weighting.

Definitions, for term ``t``, document ``d`` and the corpus lines:

* ``n(t,d)``  occurrences of ``t`` in ``d`` (all lines of the document);
* ``len(d)``  all term occurrences of ``d``, ``''`` terms included;
* ``tf``      ``n(t,d) / len(d)``;
* ``N``       number of input lines (not distinct documents);
* ``df(t)``   distinct documents containing ``t``;
* ``idf``     ``log10(N / df)``, unsmoothed, so a term in every line's
  document has ``idf = 0`` and a zero vector;
* ``w``       ``tf * idf``.

Weights are kept flat, one row per ``(term, doc_id)`` that occurs. Nested
vectors are views built on request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.functions.text import ENTITY_PATTERN, entity_kind, is_entity, query_term
from termsim.operators.corpus import (
    TermPredicate,
    corpus_size,
    counts_with_lengths,
    doc_frequency,
)
from termsim.operators.nesting import nest


def candidate_filter(query: Column | str | None = None) -> TermPredicate:
    """Keep entity terms, and the query term itself whether entity or not.

    The query is compared by equality, never spliced into a pattern, so a
    term such as ``gene_egfr+_gene`` matches literally.
    """

    def keep(term: Column) -> Column:
        if query is None:
            return is_entity(term)
        return is_entity(term) | (term == query_term(query))

    return keep


def filter_terms(
    df: DataFrame, query: Column | str | None = None, pattern: str = ENTITY_PATTERN
) -> DataFrame:
    """Rows whose ``term`` fully matches ``pattern`` (an anchored Java regex),
    plus rows of the query term itself, matched literally."""
    keep = F.col("term").rlike(pattern)
    if query is not None:
        keep = keep | (F.col("term") == query_term(query))
    return df.where(keep)


def tf_parts(
    lines: DataFrame,
    keep: TermPredicate | None = None,
    query: Column | str | None = None,
    also: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The two halves of a tf computation, from one tokenized scan.

    Returns ``(pairs, docs)``: ``pairs`` is ``(doc_id, term, term_count)``
    for the terms ``keep`` admits and those ``also`` names, ``docs`` is one row per document with at
    least one term, ``(doc_id, doc_len)``, plus ``q_count`` (the query's
    occurrences, NULL where absent) when ``query`` is given.
    """
    return split_counts(counts_with_lengths(lines, keep, also), query)


def split_counts(counted: DataFrame, query: Column | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``(doc_id, term, term_count, is_length)`` rows into pairs and documents."""
    per_doc = [F.sum(F.when(F.col("is_length"), F.col("term_count"))).alias("doc_len")]
    if query is not None:
        per_doc.append(
            F.max(
                F.when(
                    ~F.col("is_length") & (F.col("term") == query_term(query)),
                    F.col("term_count"),
                )
            ).alias("q_count")
        )
    docs = counted.groupBy("doc_id").agg(*per_doc).where(F.col("doc_len") > 0)
    pairs = counted.where(~F.col("is_length")).drop("is_length")
    return pairs, docs


def term_frequency(
    lines: DataFrame,
    keep: TermPredicate | None = None,
    query: Column | str | None = None,
) -> DataFrame:
    """``(doc_id, term, term_count, doc_len, tf)`` for every occurring pair.

    ``keep`` limits the terms returned; lengths always count every term.
    With ``query`` set, ``q_tf`` is added: the query's tf in the same
    document, NULL where the query does not occur.
    """
    pairs, docs = tf_parts(lines, keep, query)
    out = pairs.join(docs, "doc_id").withColumn(
        "tf", F.col("term_count") / F.col("doc_len")
    )
    if query is not None:
        out = out.withColumn("q_tf", F.col("q_count") / F.col("doc_len")).drop("q_count")
    return out


def inverse_doc_frequency(lines: DataFrame, keep: TermPredicate | None = None) -> DataFrame:
    """``(term, doc_freq, idf)`` with ``idf = log10(N / doc_freq)``."""
    return with_idf(doc_frequency(lines, keep), corpus_size(lines))


def with_idf(doc_freq: DataFrame, size: DataFrame) -> DataFrame:
    """Attach ``idf`` to a ``(term, doc_freq)`` table, given the one-row size.

    The line count enters as a scalar subquery: computed once, no join, and
    no inflated size estimate that could mislead the join planner.
    """
    n_docs = size.select("n_docs").scalar()
    return doc_freq.withColumn("idf", F.log10(n_docs / F.col("doc_freq")))


def tfidf(lines: DataFrame, keep: TermPredicate | None = None) -> DataFrame:
    """``(term, doc_id, tfidf)``: one weight per term and document it occurs in.

    ``keep`` filters whole terms after weighting over all terms, so document
    lengths and document frequencies are those of the full corpus.
    Weights of 0.0 (terms in as many documents as there are lines) are kept.
    Document frequencies are counted from the per-document counts directly,
    so the length join runs once.
    """
    pairs, docs = tf_parts(lines, keep)
    df = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = with_idf(df, corpus_size(lines))
    tf = pairs.join(docs, "doc_id").withColumn("tf", F.col("term_count") / F.col("doc_len"))
    return tf.join(idf, "term").select(
        "term", "doc_id", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def tfidf_from_counts(counted: DataFrame, size: DataFrame) -> DataFrame:
    """``(term, doc_id, tfidf)`` from counted rows and the one-row line count.

    ``counted`` is ``(doc_id, term, term_count, is_length)`` as produced by
    ``counts_with_lengths``, possibly merged from several batches. Document
    frequencies come from the counts, so the length join runs once.
    """
    pairs, docs = split_counts(counted)
    tf = pairs.join(docs, "doc_id").withColumn("tf", F.col("term_count") / F.col("doc_len"))
    df = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    return tf.join(with_idf(df, size), "term").select(
        "term", "doc_id", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def entity_weights(lines: DataFrame, query: Column | str | None = None) -> DataFrame:
    """TF-IDF weights of entity terms and of the query term only."""
    return tfidf(lines, candidate_filter(query))


def query_vector(lines: DataFrame, query: Column | str) -> DataFrame:
    """``(doc_id, q_weight)``: the query term's weight in each document it is in."""
    return (
        tfidf(lines, lambda t: t == query_term(query))
        .select("doc_id", F.col("tfidf").alias("q_weight"))
    )


def candidate_vocabulary(lines: DataFrame, query: Column | str | None = None) -> DataFrame:
    """``(term, kind)``: distinct entity terms of the corpus, plus the query.

    ``kind`` is 'gene' or 'dis', NULL for a non-entity query term. The query
    is listed only if some line contains it.
    """
    from termsim.operators.corpus import explode_terms

    return (
        explode_terms(lines)
        .where(candidate_filter(query)(F.col("term")))
        .select("term")
        .distinct()
        .withColumn("kind", entity_kind("term"))
    )


def term_norms(lines: DataFrame, keep: TermPredicate | None = None) -> DataFrame:
    """``(term, norm)``: Euclidean norm of each term's weight vector.

    Computed as ``idf * sqrt(sum(tf^2))`` in one aggregation per term, so the
    weights are never joined back to the document frequencies.
    """
    tf = term_frequency(lines, keep)
    per_term = tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.sum(F.col("tf") * F.col("tf")).alias("tf_sq"),
    )
    return with_idf(per_term, corpus_size(lines)).select(
        "term", (F.col("idf") * F.sqrt("tf_sq")).alias("norm")
    )


def _nested_tf(pairs: DataFrame, docs: DataFrame, out: str, shards: int) -> DataFrame:
    tf = pairs.join(docs, "doc_id").withColumn("tf", F.col("term_count") / F.col("doc_len"))
    return nest(tf, "term", F.struct("doc_id", "tf"), "doc_id", out, shards)


def posting_lists(lines: DataFrame, keep: TermPredicate | None = None, shards: int = 1) -> DataFrame:
    """``(term, shard, postings)``: the inverted index.

    ``postings`` is an array of ``struct(doc_id, tf)`` sorted by doc_id. A
    term has one row per shard in use, and one row in all by default.
    """
    return _nested_tf(*tf_parts(lines, keep), "postings", shards)


def sparse_vectors(lines: DataFrame, keep: TermPredicate | None = None, shards: int = 1) -> DataFrame:
    """``(term, shard, vector)``: each term's weights as a doc_id -> weight map.

    A term has one map per shard in use, whose keys never overlap, and one map
    in all by default. Weights get their IDF factor after nesting, so it is
    joined to a row per map, not to a row per document.
    """
    pairs, docs = tf_parts(lines, keep)
    df = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    weighted = F.transform("entries", lambda e: F.struct(e["doc_id"], e["tf"] * F.col("idf")))
    return (
        _nested_tf(pairs, docs, "entries", shards)
        .join(with_idf(df, corpus_size(lines)), "term")
        .select("term", "shard", F.map_from_entries(weighted).alias("vector"))
    )
