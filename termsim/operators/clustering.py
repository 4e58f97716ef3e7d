"""Clusters of entity terms by their TF-IDF document vectors.

A term's vector has one entry per document, which grows with the corpus.
Documents are therefore projected onto a fixed number of buckets first: each adds
its weight to a few hashed buckets, with a hashed sign. Documents that meet in a
bucket cancel out on average, so cosines of terms stay the same however many
documents there are, and every vector and cluster center has a bounded size. The
vectors are L2-normalised and clustered by Spark ML's k-means with cosine
distance, trained on the executors. Spark SQL cannot build a sparse ML
vector, so one small Python function does that, once per entity term.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.functions.text import is_entity
from termsim.operators.weights import tfidf

DOC_BUCKETS = 1 << 14
#: Buckets that each document adds to. With several, no term's weights all cancel out.
DOC_PLACES = 4


def hashed_term_vectors(lines: DataFrame, buckets: int = DOC_BUCKETS) -> DataFrame:
    """``(term, features)``: each entity term's signed weights over hashed document buckets."""
    places = F.array(*(F.xxhash64(F.lit(i), "doc_id") for i in range(DOC_PLACES)))
    w = tfidf(lines, is_entity).where(F.col("tfidf") > 0).withColumn("place", F.explode(places))
    signed = F.when(F.col("place") < 0, -F.col("tfidf")).otherwise(F.col("tfidf"))
    per_bucket = w.groupBy(
        "term", F.pmod("place", F.lit(buckets)).cast("int").alias("bucket")
    ).agg(F.sum(signed).alias("w"))
    # At most ``buckets`` entries per term, so the collected row is bounded.
    entries = per_bucket.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "w"))).alias("entries")
    )
    to_vector = F.udf(
        lambda idx, vals: Vectors.sparse(buckets, idx, vals), VectorUDT()
    )
    return entries.select(
        "term", to_vector(F.col("entries.bucket"), F.col("entries.w")).alias("features")
    )


def term_clusters(lines: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """``(term, cluster)`` for every entity term with a non-zero vector."""
    vectors = hashed_term_vectors(lines)
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", maxIter=30).fit(vectors)
    return model.transform(vectors).select("term", F.col("prediction").alias("cluster"))
