"""Turn raw documents into shards of a training mix.

``STAGES`` names the steps in order. Each takes the documents that the step
before it kept and returns a DataFrame; all but the last return documents with
their columns unchanged. ``run`` applies them, writing every result to the
session's shared folder, so that a later step starts from stored rows.

Defined cases: texts that are null or hold no letter are in no language and go in
the first step. If no document has a language label, no language can be told and
all go. Further columns are passed on up to the last step. An empty table gives an
empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsim.llm.decontamination import contamination
from termsim.llm.language_id import UNKNOWN, fit_languages, language_of
from termsim.llm.mixing import mix_sources
from termsim.llm.near_duplicates import near_duplicates
from termsim.llm.sharding import shard_records
from termsim.sources.shared import checkpoint_root

#: Documents of one source whose repeats are settled one after another.
PART_DOCS = 100_000


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in one of the labelled languages; drop those without any letter or a clear language."""
    found = language_of(F.col("text"), fit_languages(docs))
    kept = (F.col("_language.lang_pred") != UNKNOWN) & ~F.col("_language.ambiguous")
    return docs.withColumn("_language", found).where(kept).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document comes out as often as the mix reads it on average. What is left of
    one document's fraction is carried on to the next larger one of its source, so
    whole sources stay on target. Long runs are settled in parts.
    """
    mixed = mix_sources(docs).where("taken > 0")
    counts = mixed.groupBy("source_number").agg(F.count("*").alias("_docs"))  # one row per source
    order = Window.partitionBy("source_number", "_part").orderBy("size", "doc_id")
    reads = F.sum(F.col("taken") / F.col("size"))
    taken = (
        mixed.join(F.broadcast(counts), "source_number")
        .withColumn("_part", F.pmod(F.xxhash64("doc_id"), 1 + F.floor(F.col("_docs") / PART_DOCS)))
        .withColumn("_until", F.floor(reads.over(order.rowsBetween(Window.unboundedPreceding, 0)) + 0.5))
        .select("doc_id", (F.col("_until") - F.lag("_until", 1, 0).over(order)).cast("int").alias("_times"))
    )
    return (
        docs.join(taken.where("_times > 0"), "doc_id")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*docs.columns)
    )


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in one of the output shards."""
    return shard_records(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", source_mix),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = f"{checkpoint_root(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
