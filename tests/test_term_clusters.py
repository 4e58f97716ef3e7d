"""Clustering assigns every entity term with a vector, and keeps twins together."""

from __future__ import annotations

from pyspark.sql import functions as F

from termsim.operators.clustering import hashed_term_vectors, term_clusters

# A made-up corpus: two groups of genes that always occur together, and
# filler words so that no entity occurs in every document.
CORPUS = [
    "d1 gene_a_gene gene_b_gene x",
    "d2 gene_a_gene gene_b_gene y",
    "d3 dis_c_dis dis_d_dis z",
    "d4 dis_c_dis dis_d_dis w",
    "d5 gene_a_gene gene_b_gene x",
    "d6 filler only here",
]


def test_twins_share_a_cluster(spark):
    lines = spark.createDataFrame([(v,) for v in CORPUS], "value string")
    got = {r.term: r.cluster for r in term_clusters(lines, k=2).collect()}
    assert set(got) == {"gene_a_gene", "gene_b_gene", "dis_c_dis", "dis_d_dis"}
    assert got["gene_a_gene"] == got["gene_b_gene"]
    assert got["dis_c_dis"] == got["dis_d_dis"]
    assert got["gene_a_gene"] != got["dis_c_dis"]


def test_clusters_cover_the_entity_vocabulary(spark):
    import os

    from landing_checks import data_root

    from termsim.operators.health import entity_term_inventory
    from termsim.sources.lines import read_corpus_lines

    lines = read_corpus_lines(spark, os.path.join(data_root(), "sf0.001"))
    clusters = term_clusters(lines, k=50)
    assert clusters.count() == entity_term_inventory(lines).count()
    assert clusters.agg(F.countDistinct("cluster")).first()[0] <= 50


def test_terms_without_common_documents_stay_apart_in_few_buckets(spark):
    # Made-up lines: far more documents than buckets.
    term = F.when(F.col("id") < 3000, "gene_a_gene gene_b_gene").otherwise("dis_c_dis")
    lines = spark.range(6000).select(F.concat(F.lit("d"), "id", F.lit(" x "), term).alias("value"))
    v = {r.term: r.features for r in hashed_term_vectors(lines, buckets=1024).collect()}
    cosine = lambda a, b: v[a].dot(v[b]) / (v[a].norm(2) * v[b].norm(2))
    assert abs(cosine("gene_a_gene", "dis_c_dis")) < 0.15
    assert cosine("gene_a_gene", "gene_b_gene") > 0.999
