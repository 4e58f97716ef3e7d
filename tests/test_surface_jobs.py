"""Approximate statistics stay within their bounds; surface-form jobs are exact."""

from __future__ import annotations

import os
import unicodedata

import pytest
from landing_checks import assert_same_rows, data_root, duck, duck_rows, spark_rows

from termsim.operators.approximate import approx_top_terms
from termsim.plans import surface as S
from termsim.plans import weighting as W

LANDINGS = ["sf0.001", "odd"]


@pytest.mark.parametrize("landing", LANDINGS)
def test_top_terms_and_estimated_ranking(spark, landing):
    tables = os.path.join(data_root(), landing)
    con = duck(tables)
    assert_same_rows(spark_rows(S.approx_top_terms(spark, tables)),
                     duck_rows(con, S.APPROX_TOP_TERMS_SQL))
    assert_same_rows(spark_rows(S.approx_similar_terms(spark, tables)),
                     duck_rows(con, W.SIMILAR_TERMS_SQL), ordered=True)


@pytest.mark.parametrize("landing", LANDINGS)
def test_entity_lexicon_matches_sql(spark, landing):
    tables = os.path.join(data_root(), landing)
    assert_same_rows(spark_rows(S.entity_lexicon_from_corpus(spark, tables)),
                     duck_rows(duck(tables), S.ENTITY_LEXICON_FROM_CORPUS_SQL))
