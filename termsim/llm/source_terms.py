"""Audit how the wording of each source differs from its language and other sources.

Terms are runs of letters, with A-Z lower-cased. Inside a task they are counted
without making a string per word: every word start of a text buffer is a
pointer, and pointers are sorted by the words they point to, eight bytes at a
time, looking further only among words that still agree. Runs of equal words
then give, for every language and source, the term's occurrences and documents.

A language keeps the terms found in at least ``min_docs`` of its documents. For
every source of a language, and for the language as a whole, a kept term has the
smoothed share ``p = 1 + floor(10^9 (count + 5) / (N + 5 V))``, where ``N`` is the
sum of the group's counts and ``V`` the number of kept terms. The audit lists

* ``pair``: every other source of the language with the sum of differences in
  ``p`` over all kept terms, most different first;
* ``term``: the terms that a source uses more than its language does, by the
  difference in ``p``, up to rank 50.

Everything is in whole numbers, so results do not depend on the order of sums.

Defined cases: null texts, languages and sources count as empty ones. Sources
without any word take part with counts of zero. Repeated rows count each. An
empty table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.llm.texts import text_chunks
from termsim.operators.ranking import top_k_per_group
from termsim.sources.shared import stored

MIN_DOCS = 30
TOP_TERMS = 50
PRIOR = 5
WHOLE = 1_000_000_000
BUFFER_BYTES = 8 << 20
BLOCK_ROWS = 1 << 18
GRID_CELLS = 1 << 22

COUNTED = "lang string, source string, term string, docs long, count long"


def _letter_bytes() -> np.ndarray:
    """Lower-cased byte for bytes of letters (A-Z, a-z and all non-ASCII), 0 for all others."""
    table = np.zeros(256, np.uint8)
    for first, last, lower in ((0x41, 0x5A, 0x20), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
        table[first : last + 1] = np.arange(first, last + 1) + lower
    return table


LETTER_BYTES = _letter_bytes()


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased buffer, and start, length and row of every word in it.

    Words do not reach from one row into the next.
    """
    lowered = LETTER_BYTES[data]
    inside = np.concatenate([[False], lowered > 0, [False]])
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]
    opens[joined] = closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return lowered, starts, ends - starts, np.searchsorted(offsets, starts, side="right") - 1


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order words by content and number the runs of equal ones.

    Equal words keep their order. Returns the order and, along it, each word's run.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    order = np.arange(len(starts))
    run = np.zeros(len(starts), np.int64)
    open_places = np.arange(len(starts))
    depth = 0
    while len(open_places):
        word = order[open_places]
        key = np.zeros(len(word), np.uint64)
        for i in range(depth, depth + 8):
            letter = padded[np.minimum(starts[word] + i, len(padded) - 1)]
            key = (key << np.uint64(8)) | np.where(lengths[word] > i, letter, 0).astype(np.uint64)
        own = run[open_places]
        turn = np.argsort(key, kind="stable") if depth == 0 else np.lexsort((key, own))
        word, key, own = word[turn], key[turn], own[turn]
        order[open_places] = word
        new = np.ones(len(word), bool)
        new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
        # A run is named by its first place, so names stay in order and unique.
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(word)))
        run[open_places] = np.repeat(open_places[first], size)
        depth += 8
        further = (np.maximum.reduceat(lengths[word], first) > depth) & (size > 1)
        open_places = open_places[np.repeat(further, size)]
    return order, run


def _cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings of the given stretches of a buffer."""
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    parts = [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data[places])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), parts).cast(pa.string())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, sources = (batch.column(i).dictionary_encode() for i in (1, 2))
        width = max(len(sources.dictionary), 1)
        group = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
        for start, _, data, offsets in text_chunks(batch.column(0), BUFFER_BYTES):
            lowered, starts, lengths, row = word_pointers(data, offsets)
            order, run = sort_pointers(lowered, starts, lengths)
            row = row[order]
            owner = group[start + row]
            by_group = np.lexsort((row, owner, run))
            run, owner, row = run[by_group], owner[by_group], row[by_group]
            new = np.ones(len(run), bool)
            new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
            new_doc = new.copy()
            new_doc[1:] |= row[1:] != row[:-1]
            at = np.flatnonzero(new)
            if not len(at):
                continue
            word = order[run[at]]
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(owner[at] // width)),
                    sources.dictionary.take(pa.array(owner[at] % width)),
                    _cut(lowered, starts[word], lengths[word]),
                    pa.array(np.add.reduceat(new_doc.astype(np.int64), at)),
                    pa.array(np.diff(np.append(at, len(run)))),
                ],
                names=["lang", "source", "term", "docs", "count"],
            )


def term_counts_by_source(docs: DataFrame) -> DataFrame:
    """``lang, source, term, docs, count`` of every term in the texts of every source."""
    return (
        docs.select("text", "lang", "source")
        .mapInArrow(_count_terms, COUNTED)
        .groupBy("lang", "source", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    )


def _share(count: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a count, exact however large the corpus."""
    wide = "decimal(20,0)"
    part = F.lit(WHOLE).cast("decimal(10,0)") * (count + PRIOR).cast(wide)
    return F.lit(1) + F.call_function("div", part, (total + PRIOR * kept).cast(wide))


def _block_differences(block: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources of a language over one block of its terms.

    Shares are laid out as a grid of terms and sources, a slice at a time; cells
    without a row hold the source's share for a count of zero.
    """
    sources, source = np.unique(block["source"].to_numpy(object), return_inverse=True)
    rest = np.zeros(len(sources), np.int64)
    rest[source] = block["rest"]
    known = block["term"].notna().to_numpy()
    _, term = np.unique(block["term"].to_numpy(object)[known], return_inverse=True)
    source, share = source[known], block["share"].to_numpy()[known]
    by_term = np.argsort(term, kind="stable")
    term, source, share = term[by_term], source[by_term], share[by_term]
    total = np.zeros((len(sources), len(sources)), np.int64)
    terms = int(term[-1]) + 1 if len(term) else 0
    step = max(1, GRID_CELLS // len(sources))
    for low in range(0, terms, step):
        first, last = np.searchsorted(term, [low, low + step])
        grid = np.repeat(rest[:, None], min(step, terms - low), axis=1)
        grid[source[first:last], term[first:last] - low] = share[first:last]
        for i in range(len(sources)):
            total[i] += np.abs(grid - grid[i]).sum(axis=1)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": sources[a], "item": sources[b], "value": total[a, b]})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` as the module describes."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = stored(term_counts_by_source(texts), "source-terms")
    vocabulary = (
        counted.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
        .where(F.col("docs") >= min_docs)
        .drop("docs")
    )
    kept = stored(counted.drop("docs").join(vocabulary, ["lang", "term"]), "kept-terms")
    langs = (
        kept.groupBy("lang", "term")
        .agg(F.first("lang_count").alias("n"))
        .groupBy("lang")
        .agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    )
    none = F.lit(0).cast("long")
    sources = stored(
        texts.select("lang", "source")
        .distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "kept", "lang_total")]),
        "sources",
    )
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        _share(F.col("count"), F.col("total"), F.col("kept")).alias("share"),
        _share(F.col("lang_count"), F.col("lang_total"), F.col("kept")).alias("lang_share"),
    )
    terms = top_k_per_group(
        shares.where("share > lang_share").select(
            "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
        ),
        ["lang", "source"],
        [F.desc("value"), F.asc("item")],
        top_terms,
        F.col("item"),
        name="rank",
    )
    # Blocks of terms bound what one task holds, whatever the vocabulary.
    blocks = 1 + kept.count() // BLOCK_ROWS
    grid = shares.select(
        "lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block")
    ).unionByName(
        sources.select("lang", "source", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")),
        allowMissingColumns=True,
    )
    zero = F.when(F.col("kept") > 0, _share(none, F.col("total"), F.greatest("kept", F.lit(1)))).otherwise(none)
    differences = (
        grid.join(sources.select("lang", "source", zero.alias("rest")), ["lang", "source"])
        .groupBy("lang", "block")
        .applyInPandas(_block_differences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    pairs = top_k_per_group(
        differences, ["lang", "source"], [F.desc("value"), F.asc("item")], 2**31 - 1, F.col("item"), name="rank"
    )
    part = lambda df, name: df.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs, "pair").unionByName(part(terms, "term"))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
