"""Cosine similarity of term vectors and rankings.

For a query term ``q`` and a candidate ``t``::

    sim(t, q) = sum_d w(t,d) w(q,d) / (|w(t)| |w(q)|)

with ``w = tf * idf``. Because ``idf`` is constant along a term's vector,
every quantity a ranking needs comes from three per-term sums over the
documents a term occurs in: its document frequency, ``sum tf^2`` and
``sum tf * tf_q``. ``similar_terms`` therefore needs one aggregation by term
after the tf join, and no join back to the document frequencies::

    dot(t, q) = idf_t idf_q sum_d tf(t,d) tf(q,d)
    |w(t)|    = idf_t sqrt(sum_d tf(t,d)^2)

The query's own sums come from the one-row-per-document table, so no
second pass over the candidate pairs is needed.

A candidate sharing no document with the query scores 0.0; if either norm is
zero (a term in as many documents as there are lines) the score is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.operators.corpus import TermPredicate, corpus_size, counts_with_lengths
from termsim.operators.weights import candidate_filter, split_counts


# Scores are rounded to this many decimal places. Sums of the same numbers in
# different orders differ in the last bits; rounding makes mathematically
# equal scores tie exactly, so the term order breaks the tie as specified.
SCORE_DECIMALS = 12


def rounded_score(c: Column) -> Column:
    """A score rounded to ``SCORE_DECIMALS`` places (NULL stays NULL)."""
    return F.round(c, SCORE_DECIMALS)


def rank_terms(scores: DataFrame, score: str = "similarity") -> DataFrame:
    """Order by score, highest first, NULLs last, ties by term (binary order)."""
    return scores.orderBy(F.desc_nulls_last(score), F.asc("term"))


def _scored(lines: DataFrame, query: Column | str, keep: TermPredicate) -> DataFrame:
    """Per-candidate dot product, norms and similarity to the query."""
    return scores_from_counts(counts_with_lengths(lines, keep), corpus_size(lines), query)


def scores_from_counts(counted: DataFrame, size: DataFrame, query: Column | str) -> DataFrame:
    """Scores from counted rows ``(doc_id, term, term_count, is_length)``.

    ``size`` is the one-row line count ``(n_docs)``. Used for a whole
    corpus and for counts accumulated batch by batch alike.
    """
    pairs, docs = split_counts(counted, query)
    tf = pairs.join(docs, "doc_id").select(
        "term",
        (F.col("term_count") / F.col("doc_len")).alias("tf"),
        F.coalesce(F.col("q_count") / F.col("doc_len"), F.lit(0.0)).alias("q_tf"),
    )
    stats = tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.sum(F.col("tf") * F.col("tf")).alias("tf_sq"),
        F.sum(F.col("tf") * F.col("q_tf")).alias("tf_dot_q"),
    )
    # The query's own sums come from the one-row-per-document table, as a
    # scalar subquery over a global aggregate.
    q_tf = F.col("q_count") / F.col("doc_len")
    q = docs.agg(
        F.struct(
            F.count("q_count").alias("df"), F.sum(q_tf * q_tf).alias("tf_sq")
        ).alias("q")
    ).scalar()
    n_docs = size.select("n_docs").scalar()
    idf_t = F.log10(n_docs / F.col("doc_freq"))
    idf_q = F.log10(n_docs / q["df"])
    norm_t = idf_t * F.sqrt("tf_sq")
    norm_q = idf_q * F.sqrt(q["tf_sq"])
    dot = idf_t * idf_q * F.col("tf_dot_q")
    # Both scalars are computed once; a query found nowhere has df 0, and
    # then the ranking is empty.
    return stats.where(q["df"] > 0).select(
        "term",
        dot.alias("dot"),
        norm_t.alias("norm"),
        norm_q.alias("q_norm"),
        rounded_score(F.try_divide(dot, norm_t * norm_q)).alias("similarity"),
    )


def dot_products(lines: DataFrame, query: Column | str, keep: TermPredicate | None = None) -> DataFrame:
    """``(term, dot)``: each candidate's dot product with the query vector.

    Candidates are entity terms and the query unless ``keep`` says
    otherwise; 0.0 for candidates sharing no document with the query. No
    rows if the query occurs nowhere.
    """
    keep = keep or candidate_filter(query)
    return _scored(lines, query, keep).select("term", "dot")


def similarity_scores(
    lines: DataFrame, query: Column | str, keep: TermPredicate | None = None
) -> DataFrame:
    """``(similarity, term)`` for every candidate, unordered."""
    keep = keep or candidate_filter(query)
    return _scored(lines, query, keep).select("similarity", "term")


def similar_terms(lines: DataFrame, query: Column | str, keep: TermPredicate | None = None) -> DataFrame:
    """Rank entity terms (and the query itself) by cosine similarity to ``query``.

    ``lines`` is any DataFrame with a ``value`` column of corpus lines. The
    result is ``(similarity, term)``, highest first, NULLs last, ties by
    term. Candidates sharing no document score 0.0; zero-norm vectors give
    NULL; a query found in no line gives no rows.

    One scan of the lines feeds everything: term counts of the candidates,
    all document lengths and the line count. The plan shuffles by
    ``(doc_id, term)``, then by ``doc_id`` for the length join, then by
    ``term`` for the per-term sums; the query's own sums and the line count
    are one-row broadcasts.
    """
    return rank_terms(similarity_scores(lines, query, keep))
