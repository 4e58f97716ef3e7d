"""Line sources, the ranking writer and the command line, on small made-up corpora."""

from __future__ import annotations

import ast
import glob
import math
import os

import pytest

from termsim.__main__ import main as cli_main
from termsim.operators.similarity import similar_terms
from termsim.sources.lines import CORPUS_LINES_SCHEMA, SchemaMismatchError, check_schema, read_corpus
from termsim.sources.sinks import ranking_lines, write_ranking

# A small made-up entity corpus: four documents, one shared filler word.
ENTITY_CORPUS = [
    "d1 gene_egfr+_gene dis_lung_dis gene_kras_gene the",
    "d2 gene_egfr+_gene gene_egfr+_gene dis_lung_dis dis_skin_dis filler the",
    "d3 gene_tp53_gene the",
    "d4 gene_bad_dis gene__gene dis_skin_dis the",
]


def write_lines(folder, lines, name="corpus.txt"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))
    return path


def read_parts(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh if line.strip())
    return out


def test_ranking_of_made_up_corpus(spark, scratch_dir):
    lines = read_corpus(spark, write_lines(scratch_dir, ENTITY_CORPUS))
    got = [(r.similarity, r.term) for r in similar_terms(lines, "gene_egfr+_gene").collect()]
    expected = [
        (1.0, "gene_egfr+_gene"),
        (17 / (5 * math.sqrt(13)), "dis_lung_dis"),
        (0.6, "gene_kras_gene"),
        (8 / (5 * math.sqrt(13)), "dis_skin_dis"),
        (0.0, "gene_tp53_gene"),
    ]
    assert [t for _, t in got] == [t for _, t in expected]
    for (a, _), (b, _) in zip(got, expected):
        assert abs(a - b) < 1e-9


def test_zero_vector_query_gives_nulls_and_absent_query_gives_nothing(spark, scratch_dir):
    lines = read_corpus(spark, write_lines(scratch_dir, ENTITY_CORPUS))
    rows = similar_terms(lines, "the").collect()
    assert len(rows) == 6 and all(r.similarity is None for r in rows)
    assert similar_terms(lines, "absent").count() == 0


def test_writer_round_trips_and_refuses_existing_folder(spark, scratch_dir):
    lines = read_corpus(spark, write_lines(scratch_dir, ENTITY_CORPUS))
    ranking = similar_terms(lines, "gene_egfr+_gene")
    out = os.path.join(scratch_dir, "ranking")
    write_ranking(ranking, out)
    parsed = [ast.literal_eval(line) for line in read_parts(out)]
    expected = [(r.similarity, r.term) for r in ranking.collect()]
    assert parsed == expected
    with pytest.raises(Exception):
        write_ranking(ranking, out)


def test_float_text_matches_python(spark):
    values = [0.0, 1.0, 0.5, 0.0005, 0.00012345, 1e-05, 2.5e-07, 0.001, 0.123456789012]
    df = spark.createDataFrame([(v, "t'\\x") for v in values], "similarity double, term string")
    got = [r.value for r in ranking_lines(df).collect()]
    assert got == [repr((v, "t'\\x")) for v in values]


def test_cli_writes_ranking_and_stops_on_bad_arguments(spark, scratch_dir, capsys):
    src = write_lines(scratch_dir, ENTITY_CORPUS)
    out = os.path.join(scratch_dir, "cli-out")
    assert cli_main(["similar-terms", src, "gene_egfr+_gene", "--output", out]) == 0
    assert read_parts(out)[0] == "(1.0, 'gene_egfr+_gene')"
    assert cli_main(["similar-terms", src, "gene_egfr+_gene", "--output", out]) == 2
    with pytest.raises(SystemExit):
        cli_main(["similar-terms", src])


def test_cli_reads_landed_tables_by_uri(spark, scratch_dir):
    rows = [("a.txt", i, v, None) for i, v in enumerate(ENTITY_CORPUS)]
    spark.createDataFrame(rows, CORPUS_LINES_SCHEMA).write.parquet(os.path.join(scratch_dir, "corpus_lines.parquet"))
    out = os.path.join(scratch_dir, "tables-out")
    args = ["similar-terms", "--tables", f"file://{scratch_dir}", "gene_egfr+_gene", "--output", f"file://{out}"]
    assert cli_main(args) == 0
    assert read_parts(out)[0] == "(1.0, 'gene_egfr+_gene')"
    assert cli_main(args) == 2


def test_schema_check_stops_on_mismatch(spark):
    df = spark.createDataFrame([("f", "1", "x")], "file_name string, line_no string, value string")
    with pytest.raises(SchemaMismatchError):
        check_schema(df, CORPUS_LINES_SCHEMA, "corpus_lines")


def test_writer_keeps_ranking_order_across_part_files(spark, scratch_dir):
    from landing_checks import data_root

    from termsim.sources.lines import read_corpus_lines

    lines = read_corpus_lines(spark, os.path.join(data_root(), "sf0.001"))
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranking = similar_terms(lines, "gene_xf7_gene")
        out = os.path.join(scratch_dir, "ranking-parts")
        write_ranking(ranking, out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    parsed = [ast.literal_eval(line) for line in read_parts(out)]
    expected = [(r.similarity, r.term) for r in ranking.collect()]
    assert parsed == expected
