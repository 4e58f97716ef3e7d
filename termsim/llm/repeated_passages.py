"""Remove passages of 200 bytes or more that occur more than once in a corpus.

A byte goes if it lies in any 200-byte string that also starts somewhere else,
in the same document or in another. Texts are taken as UTF-8 bytes, and strings
never reach across documents.

Whether a string repeats is found as in suffix sorting by bucket-pointer
refinement. First, every string is dealt to a bucket by one 64-byte sequence in
it: the one with the smallest hash, which equal strings share. Strings that
follow each other mostly share it too, so a bucket holds short stretches of
text. Inside a bucket, positions start with the bucket of their first eight
bytes. Buckets are then refined by the bucket that lies as many bytes further on
as has been compared so far, each round using the results of the last, until
positions in one bucket agree in 200 bytes.

Only small rows about stretches are shuffled at first. Texts are cut and moved
just for buckets that hold different stretches; equal ones are settled by
counting them. Equal documents are settled before that.

Defined cases: null texts are empty, and texts under 200 bytes stay whole. Equal
texts of 200 bytes or more are removed entirely, every copy. Ids must be unique;
only id and text are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.llm.texts import mix, text_chunks
from termsim.sources.shared import checkpoint_root

LENGTH = 200
SEED_BYTES = 64
GROUP_STRETCHES = 8000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count``, modulo 2 to the 64th."""
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def rolling_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which ``span_hash`` gets the hash of any span."""
    scrambled = mix(np.arange(1, 257, dtype=np.uint64))[data]
    power, inverse = powers(_BASE, len(data)), powers(_INVERSE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled * power[:-1])])
    return sums, inverse


def span_hash(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * inverse[start])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, seed: int):
    """Runs of string starts that share their smallest seed.

    Returns row, first start, last start (both within the row), the seed's hash
    and a hash of the run's whole text.
    """
    starts = np.arange(len(data) - length + 1) if len(data) >= length else np.zeros(0, np.int64)
    row = np.searchsorted(offsets, starts, side="right") - 1
    fits = starts + length <= offsets[row + 1]
    if not fits.any():
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    sums, inverse = rolling_hashes(data)
    at = np.arange(len(data) - seed + 1)
    hashes = span_hash(sums, inverse, at, at + seed)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    # The position in the low bits settles ties in favour of the first.
    least, reach, window = hashes & ~low | at.astype(np.uint64), 1, length - seed + 1
    while reach * 2 <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < window:
        least = np.minimum(least[: len(least) - (window - reach)], least[window - reach :])
    chosen = (least[starts] & low).astype(np.int64)
    starts, row, chosen = starts[fits], row[fits], chosen[fits]
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    begin, stop = starts[first], starts[last]
    whole = span_hash(sums, inverse, begin, stop + length) + (stop - begin).astype(np.uint64)
    base = offsets[row[first]]
    return row[first], begin - base, stop - base, hashes[chosen[first]], whole


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for start, _, data, offsets in text_chunks(batch.column(1)):
            row, first, last, seed, whole = stretches(data, offsets, LENGTH, SEED_BYTES)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(row + start)),
                    pa.array(first.astype(np.int32)),
                    pa.array(last.astype(np.int32)),
                    pa.array(seed.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                ],
                names=["doc", "first", "last", "seed", "whole"],
            )


def repeats(data: np.ndarray, position: np.ndarray, length: int) -> np.ndarray:
    """Which positions start a string of ``length`` bytes that another one starts too."""
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    grams = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    bucket = np.unique(np.ascontiguousarray(grams).view(np.uint64).ravel(), return_inverse=True)[1]
    known = 8
    while known < length:
        step = min(known, length - known)
        later = np.concatenate([bucket[step:], np.zeros(step, bucket.dtype)])
        bucket = np.unique(bucket * np.int64(len(bucket) + 1) + later, return_inverse=True)[1]
        known += step
    return np.bincount(bucket[position], minlength=len(bucket))[bucket[position]] > 1


def _refine(group: pd.DataFrame) -> pd.DataFrame:
    """Spans of repeated strings in the stretches of some buckets."""
    texts = group["text"].tolist()
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    count = sizes - LENGTH + 1
    stretch = np.repeat(np.arange(len(texts)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found = repeats(np.frombuffer(b"".join(texts), np.uint8), begin[stretch] + within, LENGTH)
    stretch, within = stretch[found], within[found]
    new = np.ones(len(stretch), bool)
    new[1:] = (stretch[1:] != stretch[:-1]) | (within[1:] != within[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(stretch)) - 1 if len(first) else first
    origin = group["first"].to_numpy()[stretch[first]]
    return pd.DataFrame(
        {
            "doc": group["doc"].to_numpy()[stretch[first]],
            "begin": origin + within[first],
            "stop": origin + within[last] + LENGTH,
        }
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, data, parts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc] * len(parts), pa.int64()),
                    pa.array([p["first"] for p in parts], pa.int32()),
                    pa.array([p["seed"] for p in parts], pa.int64()),
                    pa.array([data[p["first"] : p["last"] + LENGTH] for p in parts], pa.binary()),
                ],
                names=["doc", "first", "seed", "text"],
            )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for data, parts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            upto, gone, n, rest = 0, 0, 0, []
            for p in sorted(parts, key=lambda p: (p["begin"], p["stop"])):
                if p["begin"] > upto or not n:
                    rest.append(data[upto : p["begin"]])
                    n, upto = n + 1, p["begin"]
                gone += max(0, p["stop"] - upto)
                upto = max(upto, p["stop"])
            rest.append(data[upto:])
            removed.append(gone)
            spans.append(n)
            kept.append(b"".join(rest))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array(kept, pa.binary()),
            ],
            names=["doc", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain."""
    checkpoint_root(docs.sparkSession)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), data.alias("data"))
    digests = (
        texts.select("doc", F.octet_length("data").cast("long").alias("stop"), F.sha2("data", 256).alias("digest"))
        .where(F.col("stop") >= LENGTH)
        .checkpoint()
    )
    groups = digests.groupBy("digest").agg(F.min("doc").alias("kept"), F.max("doc").alias("last"))
    groups = groups.where("kept < last").select("digest", "kept").checkpoint()
    copies = digests.join(groups, "digest").select("doc", "stop", "kept").checkpoint()
    later = copies.where("kept <> doc").select("doc")
    every_run = docs.select(F.col(id_col).cast("long").alias("doc"), text_col).mapInArrow(
        _find_stretches, "doc long, first int, last int, seed long, whole long"
    )
    # Most seeds occur once; finding the stretches twice is cheaper than storing those.
    seeds = every_run.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed").checkpoint()
    runs = every_run.join(seeds, "seed", "left_semi").join(later, "doc", "left_anti").checkpoint()
    alike = (
        runs.groupBy("seed", "whole")
        .agg(F.count("*").alias("n"), F.min("doc").alias("doc"), F.min_by("first", "doc").alias("first"), F.min_by("last", "doc").alias("last"))
        .checkpoint()
    )
    same = runs.join(alike.where("n > 1").select("seed", "whole"), ["seed", "whole"]).select(
        "doc", F.col("first").cast("long").alias("begin"), (F.col("last") + LENGTH).cast("long").alias("stop")
    )
    mixed = alike.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1").select("seed")
    open_runs = alike.join(mixed, "seed").select("doc", "first", "last", "seed").checkpoint()
    parts = 1 + open_runs.count() // GROUP_STRETCHES
    per_doc = open_runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "seed")).alias("parts"))
    refined = (
        texts.join(per_doc, "doc")
        .select("doc", "data", "parts")
        .mapInArrow(_cut, "doc long, first int, seed long, text binary")
        .groupBy(F.pmod("seed", F.lit(parts)).alias("group"))
        .applyInPandas(_refine, "doc long, begin long, stop long")
    )
    whole = copies.select("doc", F.lit(0).cast("long").alias("begin"), "stop")
    spans = same.union(refined).union(whole).groupBy("doc").agg(F.collect_list(F.struct("begin", "stop")).alias("spans"))
    found = texts.join(spans, "doc", "left").select("doc", "data", F.coalesce("spans", F.array()).alias("spans"))
    return found.mapInArrow(_remove, "doc long, n_removed long, n_spans long, kept binary").select(
        F.col("doc").alias(id_col),
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        "kept",
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents and report what is left, as a digest."""
    cleaned = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
