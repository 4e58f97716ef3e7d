"""Ranks and top-k lists without funnelling rows through one task.

``rank_rows`` numbers the rows of a totally ordered table 1, 2, 3, ... A
window over the whole table would move every row into one partition;
instead the table is range-sorted and stored once in the shared checkpoint
folder, each stored partition counts its rows, and a partition's offset (a running sum over one row per partition) is added to
each row's position inside its partition.

``top_k_per_group`` keeps the first ``k`` rows of each group in two steps:
first inside sub-groups cut by a hash of the row, then over the at most
``k * salt`` survivors of each group. A group holding a large share of all
rows is therefore ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsim.sources.shared import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition above bit 33


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank_no") -> DataFrame:
    """Add a 1-based rank in ``order`` (which must be a total order)."""
    checkpoint_root(df.sparkSession)
    # Sorting twice could cut the partitions differently, so the rows are stored.
    ordered = (
        df.orderBy(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        .checkpoint()
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    )
    # One row per partition, so the broadcast is bounded by the partition count.
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(
            name,
            (
                F.coalesce(F.col("_offset"), F.lit(0))
                + (F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS))
                + 1
            ).cast("int"),
        )
        .drop("_part", "_mono", "_offset")
        .orderBy(*order)
    )


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    spread_by: Column,
    salt: int = 16,
    name: str = "rank_no",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``spread_by`` is hashed to cut each group into ``salt`` sub-groups that
    are ranked first; only their top ``k`` rows reach the final ranking.
    """
    bucket = F.pmod(F.xxhash64(spread_by), F.lit(salt))
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn(
            "_r",
            F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)),
        )
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    return first.withColumn(
        name, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ).where(F.col(name) <= k)
