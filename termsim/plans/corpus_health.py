"""Jobs that summarise the corpus and report on the quality of landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsim.operators import health
from termsim.plans.common import SQL_ENTITY, SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS, SQL_WS, with_ctes
from termsim.sources.lines import read_corpus_lines

_ENTITY = SQL_ENTITY.format(t="term")


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of corpus totals: lines, documents, tokens, terms, pairs, entities."""
    return health.corpus_statistics(read_corpus_lines(spark, tables_dir))


CORPUS_STATISTICS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + f"""
, counts AS (SELECT doc_id, term, count(*) AS c FROM tokens GROUP BY ALL)
SELECT
  (SELECT count(*) FROM corpus_lines)::BIGINT AS n_lines,
  (SELECT count(DISTINCT doc_id) FROM tokens)::BIGINT AS n_docs,
  (SELECT count(*) FROM tokens)::BIGINT AS n_tokens,
  (SELECT count(DISTINCT term) FROM tokens)::BIGINT AS n_terms,
  (SELECT count(*) FROM counts)::BIGINT AS n_pairs,
  (SELECT count(DISTINCT term) FROM tokens WHERE {_ENTITY})::BIGINT AS n_entity_terms,
  (SELECT count(*) FROM counts WHERE {_ENTITY})::BIGINT AS n_entity_pairs,
  ((SELECT count(*) FROM corpus_lines)
   - (SELECT count(*) FROM (SELECT DISTINCT * FROM corpus_lines)))::BIGINT AS n_repeated_rows
"""


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term with occurrences, document frequency, IDF and vector norm."""
    return health.term_statistics(read_corpus_lines(spark, tables_dir))


TERM_STATISTICS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS) + """
SELECT term, sum(term_count)::BIGINT AS occurrences, count(*)::BIGINT AS doc_freq,
       any_value(idf) AS idf, sqrt(sum(tfidf * tfidf)) AS norm
FROM weights GROUP BY term
"""


def entity_term_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gene and disease term with kind, symbol, occurrences and doc frequency."""
    return health.entity_term_inventory(read_corpus_lines(spark, tables_dir))


ENTITY_TERM_INVENTORY_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + f"""
SELECT term,
  CASE WHEN starts_with(term, 'gene_') THEN 'gene' ELSE 'dis' END AS kind,
  CASE WHEN starts_with(term, 'gene_') THEN term[6:length(term) - 5]
       ELSE term[5:length(term) - 4] END AS symbol,
  count(*)::BIGINT AS occurrences, count(DISTINCT doc_id)::BIGINT AS doc_freq
FROM tokens WHERE {_ENTITY} GROUP BY term
"""


def malformed_entity_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that look like gene or disease tags but fail the entity rule."""
    return health.malformed_entity_terms(read_corpus_lines(spark, tables_dir))


MALFORMED_ENTITY_TERMS_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + f"""
SELECT term, count(*)::BIGINT AS occurrences, count(DISTINCT doc_id)::BIGINT AS doc_freq
FROM tokens
WHERE NOT {_ENTITY} AND (contains(lower(term), 'gene_') OR contains(lower(term), 'dis_'))
GROUP BY term
"""


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: blank, whitespace-only, id-only and badly spaced lines."""
    return health.line_quality_report(read_corpus_lines(spark, tables_dir))


LINE_QUALITY_REPORT_SQL = with_ctes(SQL_PARSED) + f"""
SELECT file_name,
  count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE value = '')::BIGINT AS blank,
  count(*) FILTER (WHERE value <> '' AND NOT regexp_matches(value, '[^{SQL_WS}]'))::BIGINT
    AS whitespace_only,
  count(*) FILTER (WHERE regexp_matches(value, '[^{SQL_WS}]') AND NOT contains(value, ' '))::BIGINT
    AS id_only,
  count(*) FILTER (WHERE contains(value, '  '))::BIGINT AS double_space,
  count(*) FILTER (WHERE starts_with(value, ' ') OR ends_with(value, ' '))::BIGINT AS edge_space,
  count(*) FILTER (WHERE regexp_extract(value, '^[{SQL_WS}]*[^{SQL_WS}]+([{SQL_WS}])', 1)
                     NOT IN ('', ' '))::BIGINT AS other_ws_after_id,
  count(*) FILTER (WHERE ends_with(value, chr(13)))::BIGINT AS ends_cr,
  max(len(terms))::BIGINT AS max_terms
FROM parsed GROUP BY file_name
"""


def repeated_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids that span several lines, with line, file and arrival spread."""
    return health.repeated_doc_ids(read_corpus_lines(spark, tables_dir))


REPEATED_DOC_IDS_SQL = with_ctes(SQL_PARSED) + f"""
SELECT doc_id, count(*)::BIGINT AS n_lines, count(DISTINCT file_name)::BIGINT AS n_files,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM parsed WHERE regexp_matches(value, '[^{SQL_WS}]')
GROUP BY doc_id HAVING count(*) >= 2
"""


def df_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many terms occur in exactly k documents, for every k."""
    return health.df_histogram(read_corpus_lines(spark, tables_dir))


DF_HISTOGRAM_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + """
, dfs AS (SELECT term, count(DISTINCT doc_id) AS doc_freq FROM tokens GROUP BY term)
SELECT doc_freq::BIGINT AS doc_freq, count(*)::BIGINT AS n_terms FROM dfs GROUP BY doc_freq
"""


def top_terms_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent terms with their 1-based rank."""
    return health.top_terms_by_count(read_corpus_lines(spark, tables_dir), 100)


TOP_TERMS_BY_COUNT_SQL = with_ctes(SQL_PARSED, SQL_TOKENS) + """
, occ AS (SELECT term, count(*)::BIGINT AS occurrences FROM tokens GROUP BY term)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY occurrences DESC, term)::INTEGER AS rank_no,
         term, occurrences FROM occ)
WHERE rank_no <= 100 ORDER BY rank_no
"""


def file_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many hours after its nominal date each landed file arrived."""
    return health.file_arrival_delays(read_corpus_lines(spark, tables_dir))


FILE_ARRIVAL_DELAYS_SQL = r"""
WITH f AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(*)::BIGINT AS n_rows,
    TRY_CAST(nullif(regexp_extract(file_name, '/dt=(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE)
      AS nominal_date
  FROM corpus_lines GROUP BY file_name
)
SELECT file_name, nominal_date, arrived_at,
  (epoch_us(arrived_at) - epoch_us(nominal_date::TIMESTAMP)) / 3600000000.0 AS delay_hours,
  n_rows
FROM f
"""


def doc_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile document length, with exact max and count."""
    return health.doc_length_quantiles(read_corpus_lines(spark, tables_dir))
