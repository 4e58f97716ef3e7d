"""Place records in shards of nearly equal bytes through fixed virtual slots.

Every record is hashed into one of a few thousand slots, and slots, not
records, are placed in shards. The slot-to-shard map is small, is stored in
versions, and is edited when shards have drifted apart: only the slots that the
edit names then move.

A first map places slots by size, largest first, each in the shard that is
smallest so far. A hot record key cannot overload a slot, as the text takes part
in the hash.

Defined cases: a null text has no bytes, and every record counts one byte more
than its text, so that empty ones spread too. Rows that are repeated in full go
to the same shard and keep places of their own. An empty table gives a map
without loads and no rows. Only the named columns are read.
"""

from __future__ import annotations

import heapq
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsim.sources.shared import checkpoint_root

SLOTS = 4096
SHARDS = 8


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text, plus one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(record_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; it never changes."""
    return F.pmod(F.xxhash64(record_id, text), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, id_col: str, text_col: str, slots: int = SLOTS) -> dict[int, int]:
    """Bytes in each slot in use; at most ``slots`` entries."""
    rows = (
        records.groupBy(virtual_slot(F.col(id_col), F.col(text_col), slots).alias("slot"))
        .agg(F.sum(record_size(F.col(text_col))).alias("bytes"))
        .collect()
    )
    return {r.slot: r.bytes for r in rows}


def first_map(loads: dict[int, int], shards: int = SHARDS, slots: int = SLOTS) -> list[int]:
    """A shard for each slot, with nearly equal bytes in all shards."""
    heap = [(0, shard) for shard in range(shards)]
    placed = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        filled, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (filled + loads.get(slot, 0), shard))
    return placed


def rebalanced(placed: list[int], loads: dict[int, int], shards: int, slack: float = 0.01) -> list[int]:
    """Edit a map for new loads or more shards, moving few slots.

    Slots leave the fullest shard for the emptiest one until no shard is more
    than ``slack`` above the mean or no move would help.
    """
    placed = list(placed)
    members: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(placed):
        members[shard].append((loads.get(slot, 0), slot))
    filled = [sum(size for size, _ in m) for m in members]
    mean = sum(filled) / shards
    while True:
        full, low = filled.index(max(filled)), filled.index(min(filled))
        gap = filled[full] - filled[low]
        movable = [m for m in members[full] if 0 < m[0] < gap]
        if filled[full] <= mean * (1 + slack) or not movable:
            return placed
        size, slot = min(movable, key=lambda m: (abs(gap / 2 - m[0]), m[1]))
        members[full].remove((size, slot))
        members[low].append((size, slot))
        filled[full] -= size
        filled[low] += size
        placed[slot] = low


def store_map(spark: SparkSession, path: str, version: int, placed: list[int]) -> None:
    """Add a version of the slot map to the table at ``path``."""
    shards = F.split(F.lit(",".join(map(str, placed))), ",").cast("array<int>")
    spark.range(len(placed), numPartitions=1).select(
        F.col("id").cast("int").alias("slot"), F.get(shards, F.col("id").cast("int")).alias("shard")
    ).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of a stored map, the latest if none is named."""
    stored = spark.read.parquet(path)
    chosen = stored.agg(F.max("version")).first()[0] if version is None else version
    return stored.where(F.col("version") == chosen).select("slot", "shard")


def place_records(
    records: DataFrame, slot_map: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give every record its ``shard`` and its ``place`` there, counted from 0 without gaps.

    Rows are numbered within their virtual slot and shifted by what the shard's
    earlier slots hold, so no task sorts a whole shard.
    """
    slots = slot_map.count()
    rows = records.select(
        F.col(id_col).alias("record"),
        record_size(F.col(text_col)).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot(F.col(id_col), F.col(text_col), slots).alias("slot"),
    )
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("slot")
        .agg(F.count("*").alias("n"))
        .join(slot_map, "slot")
        .select("slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("slot").orderBy("record", "text_crc32", "size")
    return (
        rows.withColumn("number", F.row_number().over(within))
        .join(F.broadcast(starts), "slot")  # at most one row per slot
        .select(
            F.col("record").alias(id_col),
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("number") - 1).alias("place"),
            F.col("slot").alias("virtual_slot"),
        )
    )


def shard_records(
    records: DataFrame,
    shards: int = SHARDS,
    slots: int = SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    map_path: str | None = None,
) -> DataFrame:
    """Measure the slots, store a first map and place all records by it.

    Without ``map_path`` the map is stored in a fresh folder below the shared
    checkpoint folder.
    """
    spark = records.sparkSession
    path = map_path or f"{checkpoint_root(spark)}/slot-maps/{uuid.uuid4().hex}"
    store_map(spark, path, 1, first_map(slot_loads(records, id_col, text_col, slots), shards, slots))
    return place_records(records, load_map(spark, path), id_col, text_col)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in eight shards of nearly equal bytes."""
    placed = shard_records(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
