"""Jobs over the network of gene and disease terms: neighbours, groups and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsim.operators import associations, neighbours
from termsim.plans.common import SQL_DEDUPED, SQL_ENTITY, SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS, with_ctes
from termsim.sources.lines import read_corpus_lines


def top_similar_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar other entity terms of every gene and disease term."""
    return neighbours.nearest_entities(read_corpus_lines(spark, tables_dir))


SQL_PAIRS = f"""
ent AS (SELECT term, doc_id, tfidf FROM weights WHERE {SQL_ENTITY.format(t='term')}),
norms AS (SELECT term, sqrt(sum(tfidf * tfidf)) AS norm FROM ent GROUP BY term),
dots AS (
  SELECT a.term AS a, b.term AS b, sum(a.tfidf * b.tfidf) AS dot
  FROM ent a JOIN ent b USING (doc_id) WHERE a.term <> b.term GROUP BY ALL
),
sims AS (
  SELECT a, b, round(dot / (x.norm * y.norm), 12) AS similarity
  FROM dots JOIN norms x ON x.term = a JOIN norms y ON y.term = b WHERE x.norm > 0 AND y.norm > 0
)"""

SQL_NEAREST = """
nearest AS (
  SELECT a AS term, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank_no,
    b AS neighbor, similarity
  FROM sims WHERE similarity > 0
)"""

TOP_SIMILAR_PER_ENTITY_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS, SQL_PAIRS, SQL_NEAREST) + """
SELECT term, rank_no::INT AS rank_no, neighbor, similarity FROM nearest WHERE rank_no <= 10
"""


def mutual_nearest_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of entity terms that are each other's single most similar entity term."""
    return neighbours.mutual_nearest(read_corpus_lines(spark, tables_dir))


MUTUAL_NEAREST_ENTITIES_SQL = with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS, SQL_PAIRS, SQL_NEAREST) + """
SELECT x.term AS term_a, x.neighbor AS term_b, x.similarity
FROM nearest x JOIN nearest y ON y.term = x.neighbor AND y.neighbor = x.term
WHERE x.rank_no = 1 AND y.rank_no = 1 AND x.term < x.neighbor
"""


def entity_similarity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of entity terms connected by similarities of at least 0.5."""
    return neighbours.similarity_components(read_corpus_lines(spark, tables_dir))


# Every term learns all terms it can reach, so the smallest names its component.
ENTITY_SIMILARITY_COMPONENTS_SQL = (
    with_ctes(SQL_PARSED, SQL_TOKENS, SQL_WEIGHTS, SQL_PAIRS).replace("WITH ", "WITH RECURSIVE ", 1)
    + """
, reached AS (
  SELECT DISTINCT term AS a, term AS b FROM ent
  UNION
  SELECT r.a, s.b FROM reached r JOIN sims s ON s.a = r.b WHERE s.similarity >= 0.5
),
named AS (SELECT a AS term, min(b) AS component FROM reached GROUP BY a)
SELECT term, component, count(*) OVER (PARTITION BY component)::BIGINT AS component_size FROM named
"""
)


def gene_disease_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes and diseases of the same lines, with how far their common mentions exceed chance."""
    return associations.gene_disease_associations(read_corpus_lines(spark, tables_dir))


SQL_MENTIONS = f"""
numbered AS (SELECT row_number() OVER () AS line, terms FROM parsed),
ents AS (
  SELECT DISTINCT line, term FROM (SELECT line, unnest(terms) AS term FROM numbered)
  WHERE {SQL_ENTITY.format(t='term')}
),
single AS (SELECT term, count(*) AS n FROM ents GROUP BY term),
together AS (
  SELECT x.term AS a, y.term AS b, count(*) AS n_both
  FROM ents x JOIN ents y USING (line) WHERE x.term <> y.term GROUP BY ALL
),
total AS (SELECT count(*)::DOUBLE AS n FROM src)"""

GENE_DISEASE_ASSOCIATIONS_SQL = with_ctes(SQL_DEDUPED, SQL_PARSED, SQL_MENTIONS) + """
, tables AS (
  SELECT a AS gene, b AS disease, n_both::DOUBLE AS k, g.n::DOUBLE AS r, d.n::DOUBLE AS c, total.n AS n
  FROM together JOIN single g ON g.term = a JOIN single d ON d.term = b, total
  WHERE starts_with(a, 'gene_') AND starts_with(b, 'dis_')
)
SELECT gene, disease, k::BIGINT AS lines_both, r::BIGINT AS lines_gene, c::BIGINT AS lines_disease,
  k * n / (r * c) AS lift,
  2 * (k * ln(k * n / (r * c))
    + CASE WHEN r > k THEN (r - k) * ln((r - k) * n / (r * (n - c))) ELSE 0 END
    + CASE WHEN c > k THEN (c - k) * ln((c - k) * n / ((n - r) * c)) ELSE 0 END
    + CASE WHEN n - r - c + k > 0 THEN (n - r - c + k) * ln((n - r - c + k) * n / ((n - r) * (n - c))) ELSE 0 END
  ) AS log_likelihood
FROM tables
"""


def hidden_gene_disease_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes and diseases never mentioned together that are strongly linked to the same terms."""
    return associations.hidden_links(read_corpus_lines(spark, tables_dir))


HIDDEN_GENE_DISEASE_LINKS_SQL = with_ctes(SQL_DEDUPED, SQL_PARSED, SQL_MENTIONS) + """
, linked AS (
  SELECT a, b FROM together JOIN single x ON x.term = a JOIN single y ON y.term = b, total
  WHERE n_both >= 3 AND n_both * total.n >= 2 * x.n * y.n
)
SELECT g.b AS gene, d.b AS disease, count(*)::INT AS n_bridges, list(g.a ORDER BY g.a) AS bridges
FROM linked g JOIN linked d ON d.a = g.a
WHERE starts_with(g.b, 'gene_') AND starts_with(d.b, 'dis_')
  AND NOT EXISTS (SELECT 1 FROM together t WHERE t.a = g.b AND t.b = d.b)
GROUP BY ALL
"""
