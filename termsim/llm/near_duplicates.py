"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the weighted set of its five-word shingles, each weighing as
often as it occurs. Two documents are near copies if their weighted Jaccard
similarity (shared weight over joint weight) is at least 0.8.

Signatures come from hashed darts: every unit of weight of a shingle is a
region into which an endless stream of darts falls at random, the same for
every document that holds that unit. A document looks at darts in order of
rank, up to a rank that leaves it about the same number of darts whatever its
length, and keeps the first dart of each signature coordinate. Two documents
agree on a coordinate with probability equal to their similarity.

Bands of coordinates bring likely pairs together, which are then checked exactly
on the texts; classes are the connected components of the pairs that hold. Two
texts at the limit of 0.8 share a band with a probability above 0.9999. First,
every document is compared with one pivot: of all documents in its buckets, the
one that meets most others. Linked documents take over the pivot's class, which
settles a group around one original. Buckets that still hold several classes are
then compared whole, inside tasks that report only links between classes. A
large bucket is dealt to many tasks in blocks; blocks of its largest class meet
the rest but not each other.

Defined cases: texts that are null or hold no word are in classes of their own.
Documents whose words are all equal are copies. Rows that repeat an id are one
document if their texts agree; input columns other than id and text are not
read, so any may be present.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.llm.components import connected_components
from termsim.llm.texts import (
    mix,
    occurrences,
    salted,
    shingle_hashes,
    text_chunks,
    word_hashes,
)
from termsim.sources.shared import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 6
BLOCK_UNITS = 1 << 18


def dart_signatures(units: np.ndarray, row: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The first dart of each of ``size`` coordinates, for every row.

    ``units`` holds one hash per unit of weight; rows without any get zeros.
    Darts fall on a unit at random ranks with a density of one, so the gap to
    the next dart is exponential.
    """
    first = np.full(rows * size, np.inf)
    dart = np.zeros(rows * size, np.uint64)
    weight = np.bincount(row, minlength=rows)
    open_rows = weight > 0
    reach = size * (math.log(size) + 2) / np.maximum(weight, 1)
    while open_rows.any():
        chosen = open_rows[row]
        unit, owner = units[chosen], row[chosen]
        rank, number = np.zeros(len(unit)), 0
        while len(unit):
            number += 1
            draw = salted(unit, number)
            rank = rank - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            near = rank < reach[owner]
            unit, owner, rank, draw = unit[near], owner[near], rank[near], mix(draw[near])
            slot = owner * size + (draw % np.uint64(size)).astype(np.int64)
            np.minimum.at(first, slot, rank)
            won = first[slot] == rank
            dart[slot[won]] = draw[won]
        open_rows &= np.isinf(first.reshape(rows, size)).any(axis=1)
        reach = np.where(open_rows, reach * 2, reach)
    return dart.reshape(rows, size)


def _weighted_shingles(data: np.ndarray, offsets: np.ndarray, width: int):
    """Word hashes, first words, and one hash per unit of shingle weight with its row."""
    words, first = word_hashes(data, offsets)
    value, row = shingle_hashes(words, first, width)
    value, row, number = occurrences(value, row)
    return words, first, salted(value, number), row


def _sketch(batches: Iterator[pa.RecordBatch], bands: int, band_rows: int) -> Iterator[pa.RecordBatch]:
    size = bands * band_rows
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column(1)):
            n = end - start
            words, first, units, row = _weighted_shingles(data, offsets, SHINGLE_WORDS)
            counts = np.diff(first)
            place = np.arange(len(words)) - np.repeat(first[:-1], counts)
            digest = [
                np.add.reduceat(
                    np.append(salted(words ^ np.uint64(side), place), np.uint64(0)),
                    np.minimum(first[:-1], len(words)),
                )
                for side in (0, 0x5BD1E995)
            ]
            signature = dart_signatures(units, row, n, size).reshape(n, bands, band_rows)
            salt = np.arange(1, band_rows + 1, dtype=np.uint64)
            band = mix(salted(signature, salt).sum(axis=2, dtype=np.uint64))
            known = pa.array(counts > 0)
            none = pa.nulls(n, pa.int64())
            keep = lambda x: pa.compute.if_else(known, pa.array(x.view(np.int64)), none)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(start, n),
                    keep(digest[0]),
                    keep(digest[1]),
                    pa.ListArray.from_arrays(
                        np.arange(0, n * bands + 1, bands, dtype=np.int32),
                        band.reshape(-1).view(np.int64),
                    ),
                    pa.array(np.bincount(row, minlength=n)),
                ],
                names=["doc", "digest_a", "digest_b", "bands", "weight"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column(1)):
            _, _, units, row = _weighted_shingles(data, offsets, SHINGLE_WORDS)
            order = np.lexsort((units, row))
            ends = np.cumsum(np.bincount(row, minlength=end - start)) * 8
            packed = pa.Array.from_buffers(
                pa.large_binary(),
                end - start,
                [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(units[order])],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), packed.cast(pa.binary())],
                names=["doc", "shingles"],
            )


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column(2), batch.column(3)
        found = np.zeros(batch.num_rows)
        for i in range(batch.num_rows):
            a = np.frombuffer(left[i].as_buffer(), np.uint64)
            b = np.frombuffer(right[i].as_buffer(), np.uint64)
            at = np.minimum(np.searchsorted(a, b), len(a) - 1)
            shared = int((a[at] == b).sum())
            found[i] = shared / (len(a) + len(b) - shared)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found)], names=["a", "b", "similarity"])


def group_links(
    shingles: list[np.ndarray], label: np.ndarray, asking: np.ndarray, asked: np.ndarray, similarity: float
) -> list[tuple[int, int]]:
    """Links that join the classes of a group: at most one less than it has classes.

    ``shingles`` holds each text's hashed units of weight and ``label`` its class.
    Texts that are ``asking`` are compared with all ``asked`` ones of other classes.
    """
    weight = np.array([len(s) for s in shingles])
    start = np.cumsum(weight) - weight
    values, unit = np.unique(np.concatenate(shingles), return_inverse=True)
    held = np.zeros(len(values), bool)
    label, links = label.copy(), []
    for i in np.flatnonzero(asking):
        if (label == label[0]).all():
            break
        own = unit[start[i] : start[i] + weight[i]]
        held[own] = True
        shared = np.add.reduceat(held[unit], start, dtype=np.int64)
        held[own] = False
        near = asked & (label != label[i]) & (shared / (weight + weight[i] - shared) >= similarity)
        joined, first = np.unique(label[near], return_index=True)
        links += [(int(i), int(j)) for j in np.flatnonzero(near)[first]]
        label[np.isin(label, joined)] = label[i]
    return links


def _pivot_links(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Near copies among documents and the most connected document of all their buckets.

    The result has ``a``, the document, and ``b``, the one it was compared with.
    """
    pivots = members.groupBy("band", "key").agg(
        F.max_by(F.struct("mates", "doc", "weight"), F.struct("mates", "doc")).alias("pivot")
    )
    # The lighter text bounds the shared weight, the heavier one the joint weight.
    lighter, heavier = F.least("weight", "pivot.weight"), F.greatest("weight", "pivot.weight")
    pairs = (
        members.join(pivots.hint("merge"), ["band", "key"])
        .where((F.col("doc") != F.col("pivot.doc")) & (lighter / heavier >= similarity))
        .groupBy(F.col("doc").alias("a"))
        .agg(F.max("pivot").alias("pivot"))
        .select("a", F.col("pivot.doc").alias("b"))
    )
    left = shingles.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
    right = shingles.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
    return (
        pairs.join(left.hint("merge"), "a")
        .join(right.hint("merge"), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(_similarities, "a long, b long, similarity double")
        .where(F.col("similarity") >= similarity)
        .select("a", "b")
        .checkpoint()
    )


def _bucket_links(members: DataFrame, shingles: DataFrame, similarity: float, block_units: int) -> DataFrame:
    """Find near copies among documents that share a bucket, enough to connect each class.

    ``members`` has ``band``, ``key``, ``doc``, its ``weight`` and ``mates``, how
    many documents it meets; the result has ``a`` and ``b``.
    """
    links = _pivot_links(members, shingles, similarity)
    # A document takes its pivot's class, and a pivot that of its own pivot.
    onward = links.select(F.col("a").alias("b"), F.col("b").alias("next"))
    joined = links.join(onward.hint("merge"), "b", "left").select(F.col("a").alias("doc"), F.coalesce("next", "b").alias("joins"))
    members = (
        members.join(joined.hint("merge"), "doc", "left")
        .select("band", "key", "doc", "weight", F.coalesce("joins", "doc").alias("class"))
        .checkpoint()
    )
    # Blocks of a bucket's largest class never meet each other, only the rest.
    classes = members.groupBy("band", "key", "class").agg(F.sum("weight").alias("units"))
    blocks = lambda units: (1 + F.floor(units / block_units)).cast("int")
    mixed = (
        classes.groupBy("band", "key")
        .agg(F.count("*").alias("classes"), F.max(F.struct("units", "class")).alias("most"), F.sum("units").alias("units"))
        .where("classes > 1")
        .select(
            "band",
            "key",
            F.col("most.class").alias("largest"),
            blocks(F.col("most.units")).alias("large_blocks"),
            blocks(F.col("units") - F.col("most.units")).alias("blocks"),
        )
    )
    rest = F.col("class") != F.col("largest")
    numbers = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    meeting = lambda large, a, b, asking: F.struct(
        F.lit(large).alias("large"), a.alias("one"), b.alias("two"), asking.alias("asking")
    )
    block = F.col("block")
    with_large = F.transform(numbers("large_blocks"), lambda i: meeting(True, i, block, F.lit(True)))
    with_rest = F.transform(
        F.filter(numbers("blocks"), lambda i: i != block),
        lambda i: meeting(False, F.least(i, block), F.greatest(i, block), i < block),
    )
    of_large = F.transform(numbers("blocks"), lambda i: meeting(True, block, i, F.lit(False)))
    sent = (
        members.join(mixed.hint("merge"), ["band", "key"])
        .withColumn("block", F.pmod(F.xxhash64("doc"), F.when(rest, F.col("blocks")).otherwise(F.col("large_blocks"))).cast("int"))
        .withColumn("meeting", F.explode(F.when(rest, F.concat(with_large, with_rest)).otherwise(of_large)))
        .select("band", "key", "doc", "class", "meeting.*")
        .join(shingles.hint("merge"), "doc")
    )

    def meet(group: pa.Table) -> pa.Table:
        doc = group["doc"].to_numpy()
        asking = group["asking"].to_numpy()
        # Documents outside the largest class also meet their own block, once.
        inside = group["large"][0].as_py() and group["one"][0].as_py() == 0
        units = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
        found = group_links(units, group["class"].to_numpy(), asking, ~asking | inside, similarity)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": doc[a], "b": doc[b]})

    return links.union(sent.groupBy("band", "key", "large", "one", "two").applyInArrow(meet, "a long, b long"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Class every document with its near copies.

    Returns one row per document: the id, ``class_id`` (the smallest id of its
    class) and ``kept`` (true for that one document). A task compares texts of
    about twice ``block_units`` shingles at once.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sketched = texts.mapInArrow(
        lambda batches: _sketch(batches, bands, band_rows),
        "doc long, digest_a long, digest_b long, bands array<long>, weight long",
    ).checkpoint()
    copies = (
        sketched.where("digest_a is not null")
        .groupBy("digest_a", "digest_b")
        .agg(F.min("doc").alias("first_doc"), F.min_by(F.struct("bands", "weight"), "doc").alias("sketch"))
        .select("digest_a", "digest_b", "first_doc", "sketch.*")
        .checkpoint()
    )
    keys = copies.select(F.col("first_doc").alias("doc"), "weight", F.posexplode("bands").alias("band", "key"))
    buckets = keys.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = keys.join(buckets, ["band", "key"]).checkpoint()
    involved = members.groupBy("doc").agg(F.sum("size").alias("mates")).checkpoint()
    shingles = (
        texts.join(involved, "doc", "left_semi")
        .mapInArrow(_shingle_sets, "doc long, shingles binary")
        .dropDuplicates(["doc"])
        .checkpoint()
    )
    links = _bucket_links(members.drop("size").join(involved.hint("merge"), "doc"), shingles, similarity, block_units)
    classes = connected_components(links)
    first = copies.join(
        classes.withColumnRenamed("node", "first_doc"), "first_doc", "left"
    ).select(
        "digest_a", "digest_b", F.coalesce("component", "first_doc").alias("class_id")
    ).checkpoint()
    out = sketched.select("doc", "digest_a", "digest_b").join(first, ["digest_a", "digest_b"], "left")
    class_id = F.coalesce("class_id", "doc")
    return out.select(
        F.col("doc").alias(id_col), class_id.alias("class_id"), F.equal_null("doc", class_id).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class all documents with their near copies."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
