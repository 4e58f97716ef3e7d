"""Mix sources of text to target weights.

Each source's texts, in order of a hash of their ids, form one stream of words,
cut into blocks of fixed length. Targets share out the words of all sources by
weight; a source repeats its text at most ``MAX_REPEATS`` times, and what it
cannot supply goes to the others by weight.

A source fills as many slots of the mix as its target asks for. Its slots are
thrown over the output shards independently, so the source counts of a shard
are a multinomial draw, while the totals stay exact. A slot reads the block that
a pseudorandom permutation of the source's blocks puts in its place, and starts
over when all blocks are used; every block is thus read equally often, give or
take one. Joining slots and blocks by block number gives the mix.

Defined cases: a null source is a source of its own, named last; texts that are
null or without words add nothing and get nothing. Rows that repeat an id are
mixed each, side by side. The same input always gives the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from termsim.sources.shared import checkpoint_root

BLOCK_WORDS = 32
SHARD_BLOCKS = 4096
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
STREAM_PARTS = 256
CHUNK = 8192
TASK_CHUNKS = 32

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def target_words(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of all sizes by weight, with no share above its limit."""
    targets = [0.0] * len(sizes)
    left, open_sources = float(sum(sizes)), set(range(len(sizes)))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends each index.

    A four-round Feistel network shuffles the next larger power of four;
    results outside the range are sent on until they fall inside.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        x, h, m = out[todo], half[todo], mask[todo]
        left, right = x >> h, x & m
        for turn in range(1, 5):
            mixed = (right + seed[todo].astype(np.uint64) * np.uint64(4) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = left << h | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def permuted_block(index: pd.Series, size: pd.Series, seed: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), seed.to_numpy()))


def source_plan(sized: DataFrame, weights: tuple[float, ...], block_words: int) -> DataFrame:
    """One row per source: its number, size, target, blocks and slots in the mix.

    The list of sources, not of their texts, passes through the driver.
    """
    totals = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[n] for n in names]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(names))])
    rows = []
    for number, (name, size, target) in enumerate(zip(names, sizes, targets, strict=True)):
        blocks = -(-size // block_words)
        rows.append((number, name, size, target, blocks, round(target / size * blocks) if size else 0))
    return sized.sparkSession.createDataFrame(
        rows, "number int, source string, source_size long, target double, blocks long, slots long"
    )


def mix_slots(plan: DataFrame, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The mix: one row per slot with its output ``shard``, source ``number`` and ``block``."""
    slots = plan.agg(F.sum("slots")).first()[0] or 0
    shards = 1 + slots // shard_blocks
    chunks = plan.where("slots > 0").select(
        "number",
        "blocks",
        "slots",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / CHUNK))).alias("chunk"),
    )
    first = F.col("chunk") * CHUNK
    return (
        chunks.repartition(1 + slots // (CHUNK * TASK_CHUNKS), "number", "chunk")
        .select(
            "number",
            "blocks",
            F.explode(F.sequence(first, F.least(first + CHUNK, F.col("slots")) - 1)).alias("slot"),
        )
        .select(
            F.pmod(F.xxhash64("number", "slot"), F.lit(shards)).alias("shard"),
            "number",
            permuted_block(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("number")).alias("block"),
        )
    )


def text_blocks(sized: DataFrame, plan: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The part of each text in each block of its source: ``words`` of text ``doc``.

    A source's stream is laid out in parts, so that no task orders a whole source.
    """
    part = F.pmod(F.xxhash64("doc"), F.lit(STREAM_PARTS))
    names = plan.select(F.col("source").alias("name"), "number")
    rows = sized.where("size > 0").join(F.broadcast(names), F.equal_null("source", "name"))  # one row per source
    rows = rows.select("number", "doc", "size", part.alias("part"))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("number", "part").agg(F.sum("size").alias("n")).select(
        "number", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    within = (
        Window.partitionBy("number", "part").orderBy("doc", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.col("start") + F.col("inside")
    return (
        rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, ["number", "part"])
        .select("number", "doc", first.alias("first"), (first + F.col("size")).alias("end"))
        .select(
            "*",
            F.explode(
                F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("end") - 1) / block_words))
            ).alias("block"),
        )
        .select(
            "number",
            "block",
            "doc",
            (
                F.least("end", (F.col("block") + 1) * block_words) - F.greatest("first", F.col("block") * block_words)
            ).alias("words"),
        )
    )


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    return docs.select(
        F.col(id_col).alias("doc"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()


def mixed_blocks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The mix itself: which texts fill the blocks of every output shard.

    One row for each text in each block read: ``shard``, ``number`` of the source,
    ``block``, the id, and how many ``words`` of the text the block holds. A block
    that a shard reads twice comes twice.
    """
    sized = _sizes(docs, id_col, text_col, source_col)
    plan = source_plan(sized, weights, block_words)
    return (
        mix_slots(plan)
        .join(text_blocks(sized, plan, block_words).hint("merge"), ["number", "block"])
        .select("shard", "number", "block", F.col("doc").alias(id_col), "words")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How many words the mix takes of every text.

    Sources weigh ``weights`` in turn, in order of their names. Returns the id,
    ``size`` in words, ``source_size``, the source's ``target``, ``taken``, and
    ``source_number`` in order of names.
    """
    sized = _sizes(docs, id_col, text_col, source_col)
    plan = source_plan(sized, weights, block_words)
    uses = mix_slots(plan).groupBy("number", "block").agg(F.count("*").alias("uses"))
    taken = (
        text_blocks(sized, plan, block_words)
        .join(uses.hint("merge"), ["number", "block"], "left")  # both grow with the texts
        .groupBy("number", "doc")
        .agg(
            F.sum(F.col("words") * F.coalesce("uses", F.lit(0))).alias("all_taken"), F.sum("words").alias("all_words")
        )
        .select(F.col("number").alias("from"), F.col("doc").alias("text"), "all_taken", "all_words")
    )
    known = sized.join(F.broadcast(plan.withColumnRenamed("source", "name")), F.equal_null("source", "name"))
    # Rows that repeat an id share what was taken in proportion to their words.
    share = F.floor(F.col("all_taken") * F.col("size") / F.col("all_words"))
    return known.join(
        taken, (F.col("number") == F.col("from")) & F.equal_null("doc", "text") & (F.col("size") > 0), "left"
    ).select(
        F.col("doc").alias(id_col),
        "size",
        "source_size",
        "target",
        F.coalesce(share, F.lit(0)).cast("long").alias("taken"),
        F.col("number").alias("source_number"),
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
