"""Alerts for genes and diseases mentioned in the same line for the first time.

Each micro-batch publishes what it changed: pairs seen for the first time, and
corrections for pairs whose new line landed earlier than the one known so far.
Changes are committed per batch, so a restarted stream goes on after the last
committed batch, loses no pair and alerts nobody twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.operators.associations import line_entities
from termsim.streaming.corpus_streams import read_deltas, run_until_caught_up, write_delta

MENTIONS = "gene string, disease string, arrived_at timestamp, file_name string, line_no long"
CHANGES = f"{MENTIONS}, corrects boolean"
PLACE = ["arrived_at", "file_name", "line_no"]


def _earliest(mentions: DataFrame) -> DataFrame:
    """One row per pair: its mention that landed first, ties by file and line."""
    first = F.min(F.struct(*PLACE)).alias("first")
    return mentions.groupBy("gene", "disease").agg(first).select("gene", "disease", "first.*")


def batch_mentions(lines: DataFrame) -> DataFrame:
    """The first mention of every gene and disease that share one of the lines."""
    return _earliest(
        line_entities(lines, *PLACE)
        .select(*PLACE, "diseases", F.explode("genes").alias("gene"))
        .select(*PLACE, "gene", F.explode("diseases").alias("disease"))
    )


def first_mention_stream(lines: DataFrame, state_dir: str) -> None:
    """Publish new pairs and corrections after every batch, until caught up."""

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch_mentions(batch)
        known = _earliest(read_deltas(batch.sparkSession, state_dir, "mentions", CHANGES, before=batch_id))
        known = known.select("gene", "disease", F.struct(*PLACE).alias("known"))
        changes = (
            found.join(known, ["gene", "disease"], "left")
            .where(F.col("known").isNull() | (F.struct(*PLACE) < F.col("known")))
            .select("gene", "disease", *PLACE, F.col("known").isNotNull().alias("corrects"))
        )
        write_delta(changes, state_dir, "mentions", batch_id)

    run_until_caught_up(lines, write, state_dir)


def current_first_mentions(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(gene, disease, arrived_at, file_name, line_no)`` over everything processed so far."""
    return _earliest(read_deltas(spark, state_dir, "mentions", CHANGES))


def mention_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert published so far; ``corrects`` marks later corrections of a pair's first mention."""
    return read_deltas(spark, state_dir, "mentions", CHANGES)
