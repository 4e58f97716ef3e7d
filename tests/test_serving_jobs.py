"""Request and label jobs equal their SQL statement."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from termsim.operators.corpus import term_counts
from termsim.operators.serving import query_parameters


def test_standing_query_can_always_be_answered(spark):
    moment = dt.datetime(2026, 1, 1)
    landed = lambda *values: spark.createDataFrame(
        [(v, moment + dt.timedelta(microseconds=3 * i)) for i, v in enumerate(values)], "value string, arrived_at timestamp"
    )
    asked = spark.createDataFrame(
        [(t,) for t in ["gone", "gone", "gone", "all", "all", "all", " b", " b", " b", "b", "a", "b", "a", None, "", ""]],
        "query_term string",
    )
    lines = landed("1 all a", "2 all b", "3 all  b")
    found = query_parameters(lines, asked).first()
    assert tuple(found) == ("a", moment + dt.timedelta(microseconds=3), moment + dt.timedelta(microseconds=6))
    assert query_parameters(landed("1 gene_egfr+_gene a", "2 b"), asked).first().query_term == "gene_egfr+_gene"
    # In as many documents as there are lines, the favourite has no vector.
    assert query_parameters(landed("1 gene_egfr+_gene"), asked).first().query_term is None
    assert tuple(query_parameters(landed(), asked).first()) == (None, None, None)


def test_only_named_terms_are_counted(spark):
    lines = spark.createDataFrame([(f"d{i} word{i} asked asked",) for i in range(500)], "value string")
    named = spark.createDataFrame([("asked",), (None,), ("absent",)], "term string")
    counts = term_counts(lines, also=named)
    assert counts.where("term = 'asked' AND term_count = 2").count() == 500
    assert counts.where("term <> 'asked'").count() < 50
