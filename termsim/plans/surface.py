"""Jobs for approximate statistics and surface forms of terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsim.operators import approximate, lexicon
from termsim.operators.similarity import similar_terms
from termsim.plans import weighting as W
from termsim.plans.common import SQL_ENTITY, SQL_PARSED, SQL_TOKENS, default_query, with_ctes
from termsim.sources.lines import read_corpus_lines


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size and number of documents, within 2%."""
    return approximate.approx_distinct_terms(read_corpus_lines(spark, tables_dir))


def approx_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated document frequency of every term, in bounded memory."""
    return approximate.approx_doc_frequency(read_corpus_lines(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms above 0.1% of all term occurrences."""
    return approximate.approx_top_terms(read_corpus_lines(spark, tables_dir), 0.001)


APPROX_TOP_TERMS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + """
, occ AS (SELECT term, count(*) AS c FROM tokens GROUP BY term),
total AS (SELECT sum(c) AS t FROM occ)
SELECT term, c::DOUBLE AS occurrences_estimate FROM occ, total WHERE c >= 0.001 * t
"""


def approx_similar_terms(
    spark: SparkSession, tables_dir: str, query: str | None = None
) -> DataFrame:
    """The similarity ranking as an estimate.

    The exact plan is a single pass over the corpus, so its scores serve as
    estimates with no error.
    """
    q = default_query(spark, tables_dir, query)
    return similar_terms(read_corpus_lines(spark, tables_dir), q).withColumnRenamed(
        "similarity", "similarity_estimate"
    )


APPROX_SIMILAR_TERMS_SQL = W.SIMILAR_TERMS_SQL.replace(
    "SELECT similarity, term FROM scores ORDER BY similarity DESC NULLS LAST, term",
    "SELECT similarity AS similarity_estimate, term FROM scores"
    " ORDER BY similarity DESC NULLS LAST, term",
)


def term_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms that differ only in case or Unicode form, grouped."""
    return lexicon.term_variant_groups(read_corpus_lines(spark, tables_dir))


def entity_lexicon_from_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity symbols per kind with their surface look-alikes."""
    return lexicon.entity_lexicon(read_corpus_lines(spark, tables_dir))


_ENT = SQL_ENTITY.format(t="term")

ENTITY_LEXICON_FROM_CORPUS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + f"""
, vocab AS (SELECT term, count(*) AS occ FROM tokens GROUP BY term),
ents AS (SELECT term FROM vocab WHERE {_ENT}),
others AS (SELECT term, occ FROM vocab WHERE NOT {_ENT}),
keyed AS (
  SELECT DISTINCT key, lookalike, occ FROM (
    SELECT regexp_replace(regexp_replace(term, '^\\(', ''), '[,.)\\r]+$', '') AS key,
           term AS lookalike, occ FROM others
    UNION ALL
    SELECT lower(left(term, 1)) || substr(term, 2) AS key, term AS lookalike, occ FROM others)
),
m AS (
  SELECT e.term, list(k.lookalike ORDER BY k.lookalike) AS lookalikes,
         sum(k.occ)::BIGINT AS lookalike_occurrences
  FROM ents e JOIN keyed k ON k.key = e.term GROUP BY e.term
)
SELECT e.term,
  CASE WHEN starts_with(e.term, 'gene_') THEN 'gene' ELSE 'dis' END AS kind,
  CASE WHEN starts_with(e.term, 'gene_') THEN e.term[6:length(e.term) - 5]
       ELSE e.term[5:length(e.term) - 4] END AS symbol,
  coalesce(m.lookalikes, []::VARCHAR[]) AS lookalikes,
  coalesce(m.lookalike_occurrences, 0)::BIGINT AS lookalike_occurrences
FROM ents e LEFT JOIN m USING (term)
"""


def term_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity terms in 50 clusters by their normalised TF-IDF document vectors."""
    from termsim.operators.clustering import term_clusters as cluster

    return cluster(read_corpus_lines(spark, tables_dir), 50)
