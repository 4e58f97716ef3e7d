"""Corpus statistics and data-quality reports.

These summarise a corpus for sizing, monitoring and fixing problems
upstream. All of them are aggregations (per line, per file, per term or per
document), each with a map-side partial step, so a hot document or a hot
term is pre-reduced on every executor before anything is shuffled. Totals
are global aggregates read as scalar subqueries, so nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.functions.text import (
    WHITESPACE_CLASS,
    doc_id,
    entity_kind,
    entity_symbol,
    has_content,
    is_entity,
    line_terms,
    nominal_date,
)
from termsim.operators.corpus import (
    corpus_size,
    counts_with_lengths,
    doc_lengths,
    term_counts,
    term_totals,
)
from termsim.operators.ranking import rank_rows
from termsim.operators.weights import term_frequency, with_idf


def term_occurrences(lines: DataFrame) -> DataFrame:
    """``(term, occurrences, doc_freq)`` for every distinct term."""
    return term_counts(lines).groupBy("term").agg(
        F.sum("term_count").alias("occurrences"),
        F.count(F.lit(1)).alias("doc_freq"),
    )


def corpus_statistics(lines: DataFrame) -> DataFrame:
    """One row of corpus totals for sizing and monitoring.

    ``n_lines`` all rows; ``n_docs`` documents with a term; ``n_tokens`` term
    occurrences; ``n_terms`` distinct terms; ``n_pairs`` distinct
    (document, term); ``n_entity_terms`` and ``n_entity_pairs`` the same for
    entity terms; ``n_repeated_rows`` rows minus distinct rows.
    """
    counted = counts_with_lengths(lines)
    pairs = counted.where(~F.col("is_length"))
    entity = is_entity("term")
    pair_totals = pairs.agg(
        F.struct(
            F.count(F.lit(1)).alias("n_pairs"),
            F.coalesce(F.sum("term_count"), F.lit(0)).cast("long").alias("n_tokens"),
            F.count(F.when(entity, F.lit(1))).alias("n_entity_pairs"),
        )
    ).scalar()
    term_totals = (
        pairs.select("term").distinct()
        .agg(
            F.struct(
                F.count(F.lit(1)).alias("n_terms"),
                F.count(F.when(entity, F.lit(1))).alias("n_entity_terms"),
            )
        )
    ).scalar()
    n_docs = (
        counted.where(F.col("is_length"))
        .groupBy("doc_id")
        .agg(F.sum("term_count").alias("doc_len"))
        .where(F.col("doc_len") > 0)
        .agg(F.count(F.lit(1)))
    ).scalar()
    n_lines = corpus_size(lines).select("n_docs").scalar()
    # Landed rows that agree on (file_name, line_no) are copies of each
    # other, so distinct rows are counted on those two small columns and the
    # line text is never shuffled; other line sources compare whole rows.
    key = ["file_name", "line_no"]
    rows = lines.select(*key) if set(key) <= set(lines.columns) else lines
    n_distinct = rows.distinct().agg(F.count(F.lit(1))).scalar()
    # Each total is a scalar subquery over a global aggregate; the one
    # output row is assembled without joining anything.
    return lines.sparkSession.range(1).select(
        n_lines.alias("n_lines"),
        n_docs.alias("n_docs"),
        pair_totals["n_tokens"].alias("n_tokens"),
        term_totals["n_terms"].alias("n_terms"),
        pair_totals["n_pairs"].alias("n_pairs"),
        term_totals["n_entity_terms"].alias("n_entity_terms"),
        pair_totals["n_entity_pairs"].alias("n_entity_pairs"),
        (n_lines - n_distinct).alias("n_repeated_rows"),
    )


def term_statistics(lines: DataFrame) -> DataFrame:
    """``(term, occurrences, doc_freq, idf, norm)`` for every term.

    One aggregation per term after the tf join: the norm is
    ``idf * sqrt(sum tf^2)``, so weights are never joined back.
    """
    tf = term_frequency(lines)
    per_term = tf.groupBy("term").agg(
        F.sum("term_count").alias("occurrences"),
        F.count(F.lit(1)).alias("doc_freq"),
        F.sum(F.col("tf") * F.col("tf")).alias("tf_sq"),
    )
    return with_idf(per_term, corpus_size(lines)).select(
        "term",
        "occurrences",
        "doc_freq",
        "idf",
        (F.col("idf") * F.sqrt("tf_sq")).alias("norm"),
    )


def entity_term_inventory(lines: DataFrame) -> DataFrame:
    """``(term, kind, symbol, occurrences, doc_freq)`` for every entity term."""
    counts = term_counts(lines, is_entity)
    return counts.groupBy("term").agg(
        F.sum("term_count").alias("occurrences"),
        F.count(F.lit(1)).alias("doc_freq"),
    ).select(
        "term",
        entity_kind("term").alias("kind"),
        entity_symbol("term").alias("symbol"),
        "occurrences",
        "doc_freq",
    )


def malformed_entity_terms(lines: DataFrame) -> DataFrame:
    """Tokens that look like entity tags but fail the entity rule.

    A term qualifies when it is not an entity term and its lower-case form
    contains ``gene_`` or ``dis_``: trailing punctuation, brackets, capitals,
    a wrong closing tag or a trailing carriage return.
    """

    def looks_tagged(t):
        low = F.lower(t)
        return ~is_entity(t) & (low.contains("gene_") | low.contains("dis_"))

    return term_counts(lines, looks_tagged).groupBy("term").agg(
        F.sum("term_count").alias("occurrences"),
        F.count(F.lit(1)).alias("doc_freq"),
    )


def line_quality_report(lines: DataFrame) -> DataFrame:
    """Format anomalies per landed file, over all its rows (repeats included)."""
    v = F.col("value")
    ws_only = (v != "") & ~has_content(v)
    after_id = F.regexp_extract(
        v, f"^[{WHITESPACE_CLASS}]*[^{WHITESPACE_CLASS}]+([{WHITESPACE_CLASS}])", 1
    )

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(v == "").alias("blank"),
        n(ws_only).alias("whitespace_only"),
        n(has_content(v) & ~v.contains(" ")).alias("id_only"),
        n(v.contains("  ")).alias("double_space"),
        n(v.startswith(" ") | v.endswith(" ")).alias("edge_space"),
        n((after_id != "") & (after_id != " ")).alias("other_ws_after_id"),
        n(v.endswith("\r")).alias("ends_cr"),
        F.max(F.size(line_terms(v))).cast("long").alias("max_terms"),
    )


def repeated_doc_ids(lines: DataFrame) -> DataFrame:
    """Document ids spread over two or more lines, and how far they spread."""
    return (
        lines.where(has_content("value"))
        .select(doc_id("value").alias("doc_id"), "file_name", "arrived_at")
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("file_name").alias("n_files"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
        .where(F.col("n_lines") >= 2)
    )


def df_histogram(lines: DataFrame) -> DataFrame:
    """``(doc_freq, n_terms)``: how many terms occur in exactly k documents."""
    return (
        term_counts(lines)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .groupBy("doc_freq")
        .agg(F.count(F.lit(1)).alias("n_terms"))
    )


def top_terms_by_count(lines: DataFrame, k: int = 100) -> DataFrame:
    """``(rank_no, term, occurrences)``: the ``k`` most frequent terms.

    Each partition keeps its own top ``k`` before the final merge, so only
    ``k`` rows per partition are moved.
    """
    order = [F.desc("occurrences"), F.asc("term")]
    top = term_totals(lines).orderBy(*order).limit(k)
    return rank_rows(top, order).select("rank_no", "term", "occurrences")


def file_arrival_delays(lines: DataFrame) -> DataFrame:
    """How late each file landed relative to its nominal date, in hours."""
    per_file = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    nominal = nominal_date("file_name")
    delay = (
        F.unix_micros("arrived_at") - F.unix_date(nominal).cast("long") * F.lit(86_400_000_000)
    ) / F.lit(3_600_000_000.0)
    return per_file.select(
        "file_name",
        nominal.alias("nominal_date"),
        "arrived_at",
        delay.alias("delay_hours"),
        "n_rows",
    )


def doc_length_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of document length, plus exact max.

    Percentiles come from Spark's mergeable quantile summary: each value is
    a document length whose rank is within ``n / accuracy`` of the target.
    """
    q = F.percentile_approx("doc_len", [0.5, 0.9, 0.99], accuracy)
    return doc_lengths(lines).agg(
        q.alias("q"),
        F.max("doc_len").alias("max_len"),
        F.count(F.lit(1)).alias("n_documents"),
    ).select(
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        "max_len",
        "n_documents",
    )
