"""Corpus statistics and quality reports equal their SQL statement."""

from __future__ import annotations

import os

import pytest
from landing_checks import assert_same_rows, data_root, duck, duck_rows, spark_rows

from termsim.plans import corpus_health as H

JOBS = [
    ("corpus_statistics", H.corpus_statistics, H.CORPUS_STATISTICS_SQL),
    ("term_statistics", H.term_statistics, H.TERM_STATISTICS_SQL),
    ("entity_term_inventory", H.entity_term_inventory, H.ENTITY_TERM_INVENTORY_SQL),
    ("malformed_entity_terms", H.malformed_entity_terms, H.MALFORMED_ENTITY_TERMS_SQL),
    ("line_quality_report", H.line_quality_report, H.LINE_QUALITY_REPORT_SQL),
    ("repeated_doc_ids", H.repeated_doc_ids, H.REPEATED_DOC_IDS_SQL),
    ("df_histogram", H.df_histogram, H.DF_HISTOGRAM_SQL),
    ("top_terms_by_count", H.top_terms_by_count, H.TOP_TERMS_BY_COUNT_SQL),
    ("file_arrival_delays", H.file_arrival_delays, H.FILE_ARRIVAL_DELAYS_SQL),
]


@pytest.mark.parametrize("landing", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, landing, name, job, sql):
    tables_dir = os.path.join(data_root(), landing)
    actual = spark_rows(job(spark, tables_dir))
    expected = duck_rows(duck(tables_dir), sql)
    assert_same_rows(actual, expected, ordered=(name == "top_terms_by_count"))
