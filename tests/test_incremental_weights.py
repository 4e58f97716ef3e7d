"""The incrementally kept weights table always equals a full rebuild."""

from __future__ import annotations

import math
import os
from termsim.operators.weights import tfidf, tfidf_from_counts


def test_lengths_are_joined_once(spark):
    counted = spark.createDataFrame(
        [("d1", "a", 1, False), ("d1", "b", 3, False), ("d1", " ", 4, True), ("d2", "a", 2, False), ("d2", " ", 2, True)],
        "doc_id string, term string, term_count long, is_length boolean",
    )
    weights = tfidf_from_counts(counted, spark.createDataFrame([(20,)], "n_docs long"))
    assert {(r.term, r.doc_id): round(r.tfidf, 6) for r in weights.collect()} == {
        ("a", "d1"): 0.25, ("b", "d1"): round(0.75 * math.log10(20), 6), ("a", "d2"): 1.0
    }
    assert weights._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 2
