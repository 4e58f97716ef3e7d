"""Jobs for the weighting pipeline: from landed lines to rankings.

Each job reads ``corpus_lines`` under ``tables_dir`` (and ``term_requests``
when it needs a default query term) and returns the DataFrame of one step
of the pipeline, with the step's public column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsim.operators import corpus, similarity, weights
from termsim.plans.common import (
    SQL_ENTITY,
    SQL_PARSED,
    SQL_QUERY,
    SQL_TOKENS,
    SQL_WEIGHTS,
    default_query,
    with_ctes,
)
from termsim.sources.lines import read_corpus_lines

#: Rows that the sharded views spread every term or document over.
NESTED_SHARDS = 64


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_lines(spark, tables_dir)


def parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line as ``(file_name, line_no, doc_id, terms)``."""
    return corpus.parse_documents(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "doc_id", "terms"
    )


PARSE_DOCUMENTS_SQL = with_ctes(SQL_PARSED) + """
SELECT file_name, line_no, doc_id, terms FROM parsed
"""


def explode_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term occurrence as ``(doc_id, term)``."""
    return corpus.explode_terms(_lines(spark, tables_dir))


EXPLODE_TERMS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + """
SELECT doc_id, term FROM tokens
"""


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, term, term_count)`` over merged documents."""
    return corpus.term_counts(_lines(spark, tables_dir))


TERM_COUNTS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + """
SELECT doc_id, term, count(*)::BIGINT AS term_count FROM tokens GROUP BY ALL
"""


def doc_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, doc_len)``: the tf denominators."""
    return corpus.doc_lengths(_lines(spark, tables_dir))


DOC_LENGTHS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + """
SELECT doc_id, count(*)::BIGINT AS doc_len FROM tokens GROUP BY ALL
"""


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_docs)``: the number of lines, the N of the IDF."""
    return corpus.corpus_size(_lines(spark, tables_dir))


CORPUS_SIZE_SQL = """
SELECT count(*)::BIGINT AS n_docs FROM corpus_lines
"""


def doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, doc_freq)`` for every term."""
    return corpus.doc_frequency(_lines(spark, tables_dir))


DOC_FREQUENCY_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + """
SELECT term, count(DISTINCT doc_id)::BIGINT AS doc_freq FROM tokens GROUP BY ALL
"""


def doc_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, bag)``: each document's sorted term counts."""
    return corpus.doc_bags(_lines(spark, tables_dir)).select("doc_id", "bag")


def doc_bag_shards(spark: SparkSession, tables_dir: str, shards: int = NESTED_SHARDS) -> DataFrame:
    """``(doc_id, shard, bag)``: term counts in rows that stay small for documents of many terms."""
    return corpus.doc_bags(_lines(spark, tables_dir), shards)


DOC_BAGS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + """
, counts AS (SELECT doc_id, term, count(*)::BIGINT AS term_count FROM tokens GROUP BY ALL)
SELECT doc_id, list({'term': term, 'term_count': term_count} ORDER BY term) AS bag
FROM counts GROUP BY doc_id
"""


def posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, postings)``: the inverted index with tf per document."""
    return weights.posting_lists(_lines(spark, tables_dir)).select("term", "postings")


def posting_list_shards(spark: SparkSession, tables_dir: str, shards: int = NESTED_SHARDS) -> DataFrame:
    """``(term, shard, postings)``: the inverted index in rows that stay small for frequent terms."""
    return weights.posting_lists(_lines(spark, tables_dir), shards=shards)


POSTING_LISTS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS) + """
SELECT term, list({'doc_id': doc_id, 'tf': tf} ORDER BY doc_id) AS postings
FROM weights GROUP BY term
"""


def document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id)``: documents with at least one term."""
    return corpus.document_ids(_lines(spark, tables_dir))


DOCUMENT_IDS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + """
SELECT DISTINCT doc_id FROM tokens
"""


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, term, tf)`` for every occurring pair."""
    return weights.term_frequency(_lines(spark, tables_dir)).select("doc_id", "term", "tf")


TERM_FREQUENCY_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS) + """
SELECT doc_id, term, tf FROM weights
"""


def inverse_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, doc_freq, idf)`` with unsmoothed base-10 IDF over N lines."""
    return weights.inverse_doc_frequency(_lines(spark, tables_dir))


INVERSE_DOC_FREQUENCY_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS) + """
SELECT term, doc_freq, log10(n_docs / doc_freq) AS idf FROM dfs, n
"""


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, doc_id, tfidf)``: the sparse weight table over all terms."""
    return weights.tfidf(_lines(spark, tables_dir))


TFIDF_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS) + """
SELECT term, doc_id, tfidf FROM weights
"""


def entity_weights(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """Weights of entity terms and of the query term, weighted over all terms."""
    q = default_query(spark, tables_dir, query)
    return weights.entity_weights(_lines(spark, tables_dir), q)


ENTITY_WEIGHTS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS, SQL_QUERY) + f"""
SELECT term, doc_id, tfidf FROM weights
WHERE {SQL_ENTITY.format(t='term')} OR term = (SELECT q FROM q)
"""


def query_vector(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """``(doc_id, q_weight)``: the query term's weight vector."""
    q = default_query(spark, tables_dir, query)
    return weights.query_vector(_lines(spark, tables_dir), q)


QUERY_VECTOR_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS, SQL_QUERY) + """
SELECT doc_id, tfidf AS q_weight FROM weights WHERE term = (SELECT q FROM q)
"""


def candidate_vocabulary(
    spark: SparkSession, tables_dir: str, query: str | None = None
) -> DataFrame:
    """``(term, kind)``: the candidates of a similarity query."""
    q = default_query(spark, tables_dir, query)
    return weights.candidate_vocabulary(_lines(spark, tables_dir), q)


CANDIDATE_VOCABULARY_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_QUERY) + f"""
SELECT DISTINCT term,
  CASE WHEN {SQL_ENTITY.format(t='term')} AND starts_with(term, 'gene_') THEN 'gene'
       WHEN {SQL_ENTITY.format(t='term')} THEN 'dis' END AS kind
FROM tokens
WHERE {SQL_ENTITY.format(t='term')} OR term = (SELECT q FROM q)
"""


def sparse_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, vector)``: doc_id -> weight maps for every term."""
    return weights.sparse_vectors(_lines(spark, tables_dir)).select("term", "vector")


def sparse_vector_shards(spark: SparkSession, tables_dir: str, shards: int = NESTED_SHARDS) -> DataFrame:
    """``(term, shard, vector)``: weight maps that stay small for frequent terms."""
    return weights.sparse_vectors(_lines(spark, tables_dir), shards=shards)


SPARSE_VECTORS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS) + """
SELECT term, map_from_entries(list({'k': doc_id, 'v': tfidf} ORDER BY doc_id)) AS vector
FROM weights GROUP BY term
"""


def term_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, norm)``: Euclidean norms of every term's weight vector."""
    return weights.term_norms(_lines(spark, tables_dir))


TERM_NORMS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS) + """
SELECT term, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY term
"""

SQL_SCORES = f"""
cand AS (
  SELECT DISTINCT term FROM weights
  WHERE {SQL_ENTITY.format(t='term')} OR term = (SELECT q FROM q)
),
qv AS (SELECT doc_id, tfidf AS qw FROM weights WHERE term = (SELECT q FROM q)),
norms AS (SELECT term, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY term),
dots AS (
  SELECT w.term, sum(w.tfidf * qv.qw) AS dot
  FROM weights w JOIN qv USING (doc_id) GROUP BY w.term
),
scores AS (
  SELECT c.term, coalesce(d.dot, 0.0) AS dot,
    CASE WHEN nt.norm = 0 OR nq.norm = 0 THEN NULL
         ELSE round(coalesce(d.dot, 0.0) / (nt.norm * nq.norm), 12) END AS similarity
  FROM cand c
  JOIN norms nt ON nt.term = c.term
  JOIN norms nq ON nq.term = (SELECT q FROM q)
  LEFT JOIN dots d ON d.term = c.term
)"""


def dot_products(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """``(term, dot)``: each candidate's dot product with the query vector."""
    q = default_query(spark, tables_dir, query)
    return similarity.dot_products(_lines(spark, tables_dir), q)


DOT_PRODUCTS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS, SQL_QUERY, SQL_SCORES) + """
SELECT term, dot FROM scores
"""


def similar_terms(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """``(similarity, term)``: the ranking of entity terms for one query term."""
    q = default_query(spark, tables_dir, query)
    return similarity.similar_terms(_lines(spark, tables_dir), q)


SIMILAR_TERMS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS, SQL_QUERY, SQL_SCORES) + """
SELECT similarity, term FROM scores ORDER BY similarity DESC NULLS LAST, term
"""

