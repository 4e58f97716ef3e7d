"""Find benchmark passages inside training documents.

A benchmark item is cut into windows of ten consecutive words; an item with
fewer words is one window. Documents are searched for exact occurrences.

The search is a prefix-filtered set join. Words are ordered by how rare they
are in the benchmark. A document that contains a window contains all of its
words, so it is enough to look for the window's rarest one: every place where
a document has that word is a candidate. Its position in the window fixes where
the window would have to start and end, which must lie inside the document, and
the words between are then compared one by one.

Documents are read once and never shuffled as text: a row per word carries only
the few words around it that a window can reach. The windows are broadcast in
passes of bounded size, so a benchmark of any size can be used.

Defined cases: null texts and texts without words are not contaminated, and
items without words or id are never found. Rows that repeat both id and text
come back once. Only the named columns are read, so any others may be present.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of ASCII letters and digits and of all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
BYTES_PER_PASS = 32 << 20
RUN_WORDS = 32

_END = " "  # no word contains a space, so this stands for the end of a document


def words_of(text: Column) -> Column:
    """The words of a text as written; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", width: int = WINDOW_WORDS
) -> DataFrame:
    """One row per item and distinct window, with its rarest word and that word's offset."""
    items = (
        benchmark.select(
            F.col(id_col).cast("string").alias("item_id"),
            words_of(ascii_lower(F.col(text_col))).alias("words"),
        )
        .where("item_id is not null and size(words) > 0")
        .distinct()
    )
    last = F.greatest(F.size("words") - width, F.lit(0))
    windows = items.select(
        "item_id",
        F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, width))).alias("window"),
    ).distinct()
    counts = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return (
        windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
        .join(counts, "word")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct("n", "word", "offset")).alias("rarest"))
        .select("item_id", "window", "rarest.word", "rarest.offset")
    )


def words_in_context(docs: DataFrame, id_col: str, text_col: str, reach: int) -> DataFrame:
    """One row per word, and one for the end of the text, with the words around it.

    ``context`` holds a run of words with ``reach`` more on either side, blank
    beyond the text; ``core`` is the word's number in the run and ``at`` its
    number in the text. Cutting runs first keeps the copying per row short.
    """
    blanks = F.array_repeat(F.lit(""), reach)
    runs = F.sequence(F.lit(0), F.floor((F.size("words") - 2 * reach - 1) / RUN_WORDS).cast("int"))
    return (
        docs.select(
            F.col(id_col).alias("doc"),
            F.xxhash64(text_col).alias("version"),
            F.concat(blanks, words_of(F.col(text_col)), F.array(F.lit(_END)), blanks).alias("words"),
        )
        .select(
            "doc",
            "version",
            (F.size("words") - 2 * reach - 1).alias("n_words"),
            F.posexplode(
                F.transform(runs, lambda i: F.slice("words", i * RUN_WORDS + 1, RUN_WORDS + 2 * reach))
            ).alias("run", "context"),
        )
        .select(
            "*",
            F.posexplode(F.slice("context", reach + 1, RUN_WORDS)).alias("core", "word"),
        )
        .where("word <> ''")
        .withColumn("at", F.col("run") * RUN_WORDS + F.col("core"))
    )


def _key(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = WINDOW_WORDS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Report for every document which items occur in it and how much they cover.

    Returns the id, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (sorted ids of the items found) and ``contaminated``.
    """
    windows = benchmark_windows(benchmark, item_id_col, item_text_col, width)
    size = windows.agg(F.sum(F.octet_length(F.array_join("window", " ")) + 64)).first()[0] or 0
    passes = 1 + int(size) // bytes_per_pass
    tokens = words_in_context(docs, id_col, text_col, width - 1)
    end = docs.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("item_id"),
        F.array().cast("array<string>").alias("window"),
        F.lit(_END).alias("word"),
        F.lit(0).alias("offset"),
    )
    found = None
    for number in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == number) if passes > 1 else windows
        sought = part.union(end).select("item_id", "window", "offset", _key(F.col("word")).alias("key"))
        start, length = F.col("at") - F.col("offset"), F.size("window")
        near = F.slice("context", F.col("core") + width - F.col("offset"), length)
        same = F.transform(near, ascii_lower) == F.col("window")
        hits = (
            tokens.withColumn("key", _key(F.col("word")))
            .join(F.broadcast(sought), "key")
            .where((start >= 0) & (start + length <= F.col("n_words")))
            .where((length == 0) | same)
            .select(
                "doc",
                "version",
                "item_id",
                "n_words",
                F.when(length > 0, F.struct(start.alias("first"), (start + length).alias("end"))).alias("span"),
            )
        )
        found = hits if found is None else found.union(hits)
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["first"], a["upto"]), F.lit(0))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
        lambda a: a["n"].cast("long"),
    )
    return (
        found.groupBy("doc", "version")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.collect_set("span").alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        .select(
            F.col("doc").alias(id_col),
            "n_words",
            covered.alias("n_hit"),
            "items",
            (F.size("items") > 0).alias("contaminated"),
        )
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report benchmark passages in all documents, with a digest of the items found."""
    found = contamination(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
