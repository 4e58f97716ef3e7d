"""Every weighting job equals its SQL statement on small and odd landings."""

from __future__ import annotations

import os

import pytest
from landing_checks import assert_same_rows, data_root, duck, duck_rows, spark_rows

from termsim.plans import weighting as W

JOBS = [
    ("parse_documents", W.parse_documents, W.PARSE_DOCUMENTS_SQL),
    ("explode_terms", W.explode_terms, W.EXPLODE_TERMS_SQL),
    ("term_counts", W.term_counts, W.TERM_COUNTS_SQL),
    ("doc_lengths", W.doc_lengths, W.DOC_LENGTHS_SQL),
    ("corpus_size", W.corpus_size, W.CORPUS_SIZE_SQL),
    ("doc_frequency", W.doc_frequency, W.DOC_FREQUENCY_SQL),
    ("doc_bags", W.doc_bags, W.DOC_BAGS_SQL),
    ("posting_lists", W.posting_lists, W.POSTING_LISTS_SQL),
    ("document_ids", W.document_ids, W.DOCUMENT_IDS_SQL),
    ("term_frequency", W.term_frequency, W.TERM_FREQUENCY_SQL),
    ("inverse_doc_frequency", W.inverse_doc_frequency, W.INVERSE_DOC_FREQUENCY_SQL),
    ("tfidf", W.tfidf, W.TFIDF_SQL),
    ("entity_weights", W.entity_weights, W.ENTITY_WEIGHTS_SQL),
    ("query_vector", W.query_vector, W.QUERY_VECTOR_SQL),
    ("candidate_vocabulary", W.candidate_vocabulary, W.CANDIDATE_VOCABULARY_SQL),
    ("sparse_vectors", W.sparse_vectors, W.SPARSE_VECTORS_SQL),
    ("term_norms", W.term_norms, W.TERM_NORMS_SQL),
    ("dot_products", W.dot_products, W.DOT_PRODUCTS_SQL),
    ("similar_terms", W.similar_terms, W.SIMILAR_TERMS_SQL),
]

LANDINGS = ["sf0.001", "odd"]


@pytest.mark.parametrize("landing", LANDINGS)
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, landing, name, job, sql):
    tables_dir = os.path.join(data_root(), landing)
    actual = spark_rows(job(spark, tables_dir))
    expected = duck_rows(duck(tables_dir), sql)
    assert_same_rows(actual, expected, ordered=(name == "similar_terms"))


@pytest.mark.parametrize("landing", LANDINGS)
def test_sharded_views_unnest_to_the_plain_ones(spark, landing):
    tables_dir = os.path.join(data_root(), landing)
    bags = W.doc_bag_shards(spark, tables_dir, 4)
    postings = W.posting_list_shards(spark, tables_dir, 4)
    vectors = W.sparse_vector_shards(spark, tables_dir, 4)
    for view, key in ((bags, "doc_id"), (postings, "term"), (vectors, "term")):
        rows = [(r[0], r[1]) for r in view.select(key, "shard").collect()]
        assert len(set(rows)) == len(rows) > len({r[0] for r in rows})
    for unnested, plain in (
        (bags.selectExpr("doc_id", "inline(bag)"), W.term_counts(spark, tables_dir)),
        (postings.selectExpr("term", "inline(postings)"), W.term_frequency(spark, tables_dir)),
        (vectors.selectExpr("term", "explode(vector) AS (doc_id, tfidf)"), W.tfidf(spark, tables_dir)),
    ):
        assert_same_rows(spark_rows(unnested.select(*plain.columns)), spark_rows(plain))
