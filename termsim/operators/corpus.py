"""Corpus operators: from lines to documents, tokens, counts and nested views.

All operators take a DataFrame of lines with a ``value`` column (other
columns pass through where it makes sense) and return a DataFrame. They are
lazy: nothing runs until the caller acts on the result.

Scale notes
-----------
* Term occurrences are counted with ``groupBy(doc_id, term)``, which
  hash-partitions on both columns after a map-side partial count. A document
  that holds a large share of all lines is therefore spread over many tasks.
* The partial count keeps a hash table of nearly every ``(doc_id, term)`` pair
  of its task, about thirty times the size of the Parquet file it read. Before
  all terms are counted, lines are therefore dealt out evenly (``spread``), so
  a task's memory follows ``spark.sql.shuffle.partitions`` and not the size of
  the landed files. Only the text is shipped for that, not its terms.
* Document lengths are counted in the same pass as the terms: every line
  contributes one extra row keyed by ``LENGTH_MARKER`` that carries its token
  count. The marker contains a U+0020 space, which no term can contain, so it
  never collides with a term. One scan of the text feeds both the counts and
  the lengths.
* Per-document work after the count (such as dividing by the length) is a
  join with one row per document, so Adaptive Query Execution can split a
  hot document's partition instead of sorting it in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.functions.text import TERM_SEPARATOR, doc_id, line_terms
from termsim.operators.nesting import nest

# Key of the per-line length rows that travel with the term rows.
LENGTH_MARKER = TERM_SEPARATOR

TermPredicate = Callable[[Column], Column]

# Bounds the table that tells all tasks which terms are named.
NAMED_BUCKETS = 1 << 20


def parse_documents(lines: DataFrame) -> DataFrame:
    """One row per line: the line's ``doc_id`` and its list of ``terms``.

    Columns other than ``value`` are kept in front, so a landed table keeps
    its file name and line number. Repeated lines give repeated rows.
    """
    keep = [c for c in lines.columns if c != "value"]
    return lines.select(
        *keep,
        doc_id("value").alias("doc_id"),
        line_terms("value").alias("terms"),
    )


def _parsed(lines: DataFrame) -> DataFrame:
    """``(doc_id, terms, n_terms)`` per line, computed before any explode.

    Everything derived from the line text must be computed here, below the
    explode: an expression over ``value`` evaluated after it would make
    Spark carry the whole line along with every one of its terms, which is
    quadratic in the line length.
    """
    return lines.select(
        doc_id("value").alias("doc_id"),
        line_terms("value").alias("terms"),
    ).select("doc_id", "terms", F.size("terms").alias("n_terms"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows`` out over the session's shuffle partitions, evenly or by ``keys``.

    The number is given to Spark explicitly, because it would otherwise merge
    partitions by their compressed size, which says little about the memory
    that their terms take.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def explode_terms(lines: DataFrame) -> DataFrame:
    """One ``(doc_id, term)`` row per term occurrence.

    Repeated terms and repeated lines give repeated rows; ``''`` terms are
    rows; blank and id-only lines give none.
    """
    # explode_outer keeps Catalyst from inferring a size(terms) > 0 filter
    # that would run the tokenizer a second time; lines without terms give
    # one NULL term, which the filter drops.
    return (
        _parsed(lines)
        .select("doc_id", F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
    )


def counts_with_lengths(
    lines: DataFrame, keep: TermPredicate | None = None, also: DataFrame | None = None
) -> DataFrame:
    """Per-document term counts plus one length row per document, in one pass.

    Returns ``(doc_id, term, term_count, is_length)``. Rows with
    ``is_length`` true carry the document's total number of term
    occurrences in ``term_count`` (under the key ``LENGTH_MARKER``); the
    others are ordinary term counts. ``keep`` restricts which terms get count
    rows; lengths always count every term.

    ``also`` names further terms to count, in a column ``term``. They are told
    by a hash, so a few others come along, and callers join the names again.
    """
    if keep is None and also is None:
        lines = spread(lines.select("value"))
    tokens = _parsed(lines).select(
        "doc_id",
        "n_terms",
        # Never empty (the marker is always there) and never NULL.
        F.explode(F.concat(F.array(F.lit(LENGTH_MARKER)), F.col("terms"))).alias("term"),
    )
    marker = F.col("term") == F.lit(LENGTH_MARKER)
    if also is not None:
        bucket = F.pmod(F.xxhash64("term"), F.lit(NAMED_BUCKETS))
        named = also.select(bucket.alias("named")).distinct()
        wanted = F.col("named").isNotNull() if keep is None else F.col("named").isNotNull() | keep(F.col("term"))
        tokens = tokens.join(F.broadcast(named), bucket == F.col("named"), "left").where(marker | wanted).drop("named")
    elif keep is not None:
        tokens = tokens.where(marker | keep(F.col("term")))
    # One signed sum carries both kinds of row: term rows count up from 1,
    # length rows count down from 0. Every reader needs this one aggregate,
    # so column pruning cannot give readers different shuffles, and all of
    # them share the single tokenizing pass.
    signed = F.when(marker, -F.col("n_terms").cast("long")).otherwise(F.lit(1).cast("long"))
    return (
        tokens.groupBy("doc_id", "term")
        .agg(F.sum(signed).alias("signed_count"))
        .select(
            "doc_id",
            "term",
            F.abs("signed_count").alias("term_count"),
            (F.col("signed_count") <= 0).alias("is_length"),
        )
    )


def term_counts(lines: DataFrame, keep: TermPredicate | None = None, also: DataFrame | None = None) -> DataFrame:
    """``(doc_id, term, term_count)``: occurrences of each term in each document.

    Lines sharing a ``doc_id`` form one document. Built on
    ``counts_with_lengths`` so that reports reading the counts several times
    still tokenize the corpus once.
    """
    return (
        counts_with_lengths(lines, keep, also)
        .where(~F.col("is_length"))
        .select("doc_id", "term", "term_count")
    )


def term_totals(lines: DataFrame) -> DataFrame:
    """``(term, occurrences)`` over the whole corpus, without per-document rows."""
    return explode_terms(lines).groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))


def doc_lengths(lines: DataFrame) -> DataFrame:
    """``(doc_id, doc_len)``: all term occurrences of each document.

    Counted per line from the size of its term list, so no per-token rows
    are shuffled. Documents without any term give no row.
    """
    return (
        _parsed(lines)
        .groupBy("doc_id")
        .agg(F.sum(F.col("n_terms").cast("long")).alias("doc_len"))
        .where(F.col("doc_len") > 0)
    )


def corpus_size(lines: DataFrame) -> DataFrame:
    """One row, ``n_docs``: the number of input lines.

    This is the N of the IDF. Blank and id-only lines, repeated lines and
    several lines of one document all count. No column is read, so on
    Parquet only the file footers are touched.
    """
    return lines.agg(F.count(F.lit(1)).alias("n_docs"))


def doc_frequency(lines: DataFrame, keep: TermPredicate | None = None) -> DataFrame:
    """``(term, doc_freq)``: the number of distinct documents containing each term."""
    return (
        term_counts(lines, keep)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )


def document_ids(lines: DataFrame) -> DataFrame:
    """``(doc_id)``: the documents holding at least one term (any term)."""
    return doc_lengths(lines).select("doc_id")


def doc_bags(lines: DataFrame, shards: int = 1) -> DataFrame:
    """``(doc_id, shard, bag)``: each document's term counts nested into rows.

    ``bag`` is an array of ``struct(term, term_count)`` sorted by term. A
    document has one row per shard in use, and one row in all by default.
    Unnesting every bag gives back ``term_counts``.
    """
    return nest(term_counts(lines), "doc_id", F.struct("term", "term_count"), "term", "bag", shards)
