"""Small made-up corpora for each line-format rule, and the flagship's plan shape."""

from __future__ import annotations

import contextlib
import io
import math
import os
import re

import pytest
from landing_checks import data_root
from pyspark.sql import functions as F

from termsim.functions.text import is_entity
from termsim.operators.corpus import corpus_size, parse_documents, term_counts
from termsim.operators.similarity import similar_terms
from termsim.operators.weights import inverse_doc_frequency, term_frequency, tfidf
from termsim.sources.lines import read_corpus_lines


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


# Each made-up line with the id and terms the line format gives it.
PARSE_CASES = [
    ("d1 A a a,", "d1", ["A", "a", "a,"]),
    ("d1 a  b", "d1", ["a", "", "b"]),
    ("d1 a ", "d1", ["a", ""]),
    ("d1 a\tb", "d1", ["a\tb"]),
    (" d1 a", "d1", ["d1", "a"]),
    ("d1\ta b", "d1", ["b"]),
    ("d1\xa0a b", "d1", ["b"]),
    ("d1\x1ca b", "d1", ["b"]),
    ("d1", "d1", []),
    ("", "", []),
    (" ", "", []),
    ("\t \xa0", "", []),
    ("﻿A1 x", "﻿A1", ["x"]),
    ("A1 gene_x_gene\r", "A1", ["gene_x_gene\r"]),
    ("A1 a　b", "A1", ["a　b"]),
]


def test_line_parsing_rules(spark):
    got = parse_documents(lines_df(spark, [c[0] for c in PARSE_CASES])).collect()
    assert [(r.doc_id, list(r.terms)) for r in got] == [(c[1], c[2]) for c in PARSE_CASES]


ENTITY_KEPT = ["gene_egfr+_gene", "dis_a_b_dis", "gene___gene", "gene_a\tb_gene", "gene_αβ-1_gene"]
ENTITY_DROPPED = [
    "gene__gene", "gene_gene", "gene_a_dis", "GENE_a_GENE", "xgene_a_gene",
    "gene_a_gene,", "gene_a_gene ", "(gene_a_gene)", "Gene_a_gene", "gene_a_gene\r",
]


def test_entity_rule(spark):
    df = spark.createDataFrame([(t,) for t in ENTITY_KEPT + ENTITY_DROPPED], "term string")
    flags = [r[0] for r in df.select(is_entity("term")).collect()]
    assert flags == [True] * len(ENTITY_KEPT) + [False] * len(ENTITY_DROPPED)


def test_sample_weights_and_filterless_similarity(spark):
    lines = lines_df(spark, ["d1 I like data science", "d2 I hate data", "d3 want A"])
    assert corpus_size(lines).first()[0] == 3
    idf = {r.term: r.idf for r in inverse_doc_frequency(lines).collect()}
    assert idf["data"] == pytest.approx(math.log10(3 / 2))
    assert idf["hate"] == pytest.approx(math.log10(3))
    w = {(r.term, r.doc_id): r.tfidf for r in tfidf(lines).collect()}
    assert w[("data", "d1")] == pytest.approx(0.044023, abs=1e-6)
    assert w[("hate", "d2")] == pytest.approx(0.159040, abs=1e-6)
    sims = {r.term: r.similarity for r in similar_terms(lines, "data", lambda t: F.lit(True)).collect()}
    assert sims["data"] == pytest.approx(1.0)
    assert sims["hate"] == pytest.approx(0.8)
    assert sims["like"] == pytest.approx(0.6)
    assert sims["want"] == 0.0
    # With the entity filter only the query itself is ranked.
    assert [r.term for r in similar_terms(lines, "data").collect()] == ["data"]


def test_zero_norm_candidate_and_blank_lines_count(spark):
    lines = lines_df(spark, ["d1 gene_a_gene gene_b_gene", "d2 gene_a_gene x"])
    got = {r.term: r.similarity for r in similar_terms(lines, "gene_b_gene").collect()}
    assert got == {"gene_b_gene": 1.0, "gene_a_gene": None}
    lines = lines_df(spark, ["d1 gene_a_gene gene_b_gene", "", "d2 gene_a_gene x"])
    got = {r.term: r.similarity for r in similar_terms(lines, "gene_b_gene").collect()}
    assert got["gene_a_gene"] == pytest.approx(1 / math.sqrt(2), abs=1e-9)


def test_repeated_doc_id_merges_lines_but_counts_each(spark):
    lines = lines_df(spark, ["d1 a b", "d1 a", "d2 b"])
    assert corpus_size(lines).first()[0] == 3
    w = {(r.term, r.doc_id): r.tfidf for r in tfidf(lines).collect()}
    assert w[("a", "d1")] == pytest.approx(0.318081, abs=1e-6)
    assert w[("b", "d1")] == pytest.approx(0.058697, abs=1e-6)
    assert w[("b", "d2")] == pytest.approx(0.176091, abs=1e-6)


def test_tf_sums_to_one_and_scores_are_symmetric(spark):
    lines = read_corpus_lines(spark, os.path.join(data_root(), "sf0.001"))
    sums = term_frequency(lines).groupBy("doc_id").agg(F.sum("tf").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    ranking = similar_terms(lines, "gene_xf7_gene").where(F.col("similarity") > 0).limit(3)
    for row in ranking.collect():
        if row.term == "gene_xf7_gene":
            continue
        back = similar_terms(lines, row.term).where(F.col("term") == "gene_xf7_gene").first()
        assert back.similarity == pytest.approx(row.similarity, abs=1e-9)
        assert 0.0 <= row.similarity <= 1.0 + 1e-12


def final_plans(df) -> str:
    """The executed (final) plan trees of a query and its subqueries."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    text = buf.getvalue()
    parts = re.findall(r"== Final Plan ==(.*?)== Initial Plan ==", text, flags=re.S)
    return "\n".join(parts)


def test_flagship_tokenizes_once_and_stays_in_the_jvm(spark):
    lines = read_corpus_lines(spark, os.path.join(data_root(), "sf0.01"))
    ranking = similar_terms(lines, "gene_xf7_gene")
    ranking.collect()
    plan = final_plans(ranking)
    assert plan.count("Generate") == 1
    assert "EvalPython" not in plan
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def first_plan(df) -> str:
    """The plan tree of a query before it runs, with the way rows are dealt out."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_lines_of_one_file_are_dealt_out_before_their_terms_are_counted(spark):
    lines = lines_df(spark, [f"d{i % 50} a a b{i}" for i in range(100)]).coalesce(1)
    counts = term_counts(lines)
    got = {(r.doc_id, r.term): r.term_count for r in counts.collect()}
    assert got == {(f"d{i % 50}", t): n for i in range(100) for t, n in (("a", 4), (f"b{i}", 1))}
    # Explode and partial count stand above the exchange that deals out whole lines.
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    plan = first_plan(counts)
    assert plan.index("Generate explode") < plan.index(f"Exchange RoundRobinPartitioning({tasks}), REPARTITION_BY_NUM")


def test_filter_terms_keeps_entities_and_literal_query(spark):
    from termsim.operators.weights import filter_terms

    terms = ["gene_egfr+_gene", "gene_egfr+_gene,", "data", "dis_x_dis", "gene_egfrr_gene"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    kept = [r.term for r in filter_terms(df, "gene_egfr+_gene,").collect()]
    assert kept == ["gene_egfr+_gene", "gene_egfr+_gene,", "dis_x_dis", "gene_egfrr_gene"]
    kept = [r.term for r in filter_terms(df, "data", pattern=r"\Adis_.*\z").collect()]
    assert kept == ["data", "dis_x_dis"]


def test_partitioning_does_not_change_the_ranking(spark):
    lines = read_corpus_lines(spark, os.path.join(data_root(), "sf0.001"))
    one = [tuple(r) for r in similar_terms(lines.repartition(1), "gene_xf7_gene").collect()]
    many = [tuple(r) for r in similar_terms(lines.repartition(13), "gene_xf7_gene").collect()]
    assert one == many
