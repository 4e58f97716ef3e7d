"""Approximate statistics with bounded memory, from mergeable sketches.

* Vocabulary and document counts come from theta sketches built over the
  token stream itself: each task keeps one bounded sketch and only sketches
  are merged, so no term is ever shuffled.
* Per-term document frequencies come from theta sketches keyed by term. A
  theta sketch holds the exact set of hashed ids until it reaches its
  nominal size, so rare terms are counted exactly and frequent ones within
  about ``1 / sqrt(2^lg_entries)`` relative error, in bounded space.
* Heavy hitters come from one frequent-items sketch of bounded size per task;
  only the sketches are merged.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.operators.corpus import explode_terms


def approx_distinct_terms(lines: DataFrame, lg_entries: int = 16) -> DataFrame:
    """One row: estimated distinct terms and distinct documents with a term.

    Theta sketches of ``2^lg_entries`` entries: exact up to that many
    distinct values, about ``1 / sqrt(2^lg_entries)`` relative error above
    (0.4% by default). Each task builds one bounded sketch of the token
    stream and only sketches are merged.
    """
    tokens = explode_terms(lines)
    return tokens.agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("term", lg_entries))
        .cast("double")
        .alias("distinct_terms_estimate"),
        F.theta_sketch_estimate(F.theta_sketch_agg("doc_id", lg_entries))
        .cast("double")
        .alias("distinct_docs_estimate"),
    )


def approx_doc_frequency(lines: DataFrame, lg_entries: int = 14) -> DataFrame:
    """``(term, doc_freq_estimate)`` for every term, from theta sketches."""
    return (
        explode_terms(lines)
        .groupBy("term")
        .agg(F.theta_sketch_agg("doc_id", lg_entries).alias("sketch"))
        .select(
            "term",
            F.theta_sketch_estimate("sketch").cast("double").alias("doc_freq_estimate"),
        )
    )


def approx_top_terms(lines: DataFrame, phi: float = 0.001, tracked: int = 100_000) -> DataFrame:
    """Terms holding at least ``phi`` of all term occurrences, with estimated counts.

    Each task keeps one frequent-items sketch of at most ``tracked`` terms.
    Estimates never fall below the true count and exceed it by at most about
    ``3.5 / tracked`` of all occurrences, so no term above the threshold is
    missed. Up to about three quarters of ``tracked`` distinct terms they are exact.
    """
    most = min(tracked, 2 * math.ceil(1 / phi))
    found = explode_terms(lines).agg(
        F.expr(f"approx_top_k(term, {most}, {tracked})").alias("top"), F.count("*").alias("total")
    )
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= F.lit(phi) * F.col("total"))
        .select(F.col("item").alias("term"), F.col("count").cast("double").alias("occurrences_estimate"))
    )
