"""Surface forms of terms: case and Unicode variants, and entity look-alikes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsim.functions.text import entity_kind, entity_symbol, is_entity
from termsim.operators.corpus import term_totals


@F.pandas_udf(T.StringType())
def nfkc_lower(terms: pd.Series) -> pd.Series:
    """Unicode NFKC normal form, then Unicode lower-casing.

    Spark has no NFKC normaliser, so this small helper runs on Arrow
    batches of distinct terms (the vocabulary, never the token stream).
    """
    return terms.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).lower())


def term_variant_groups(lines: DataFrame) -> DataFrame:
    """Folded forms shared by two or more distinct terms.

    ``(folded, variants, n_variants, occurrences)``: the variants sorted by
    binary order and their total occurrences. A group holds the spellings
    of one word, so it stays small however large the corpus.
    """
    vocab = term_totals(lines).withColumnRenamed("occurrences", "occ")
    return (
        vocab.withColumn("folded", nfkc_lower("term"))
        .groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("term")).alias("variants"),
            F.count(F.lit(1)).cast("int").alias("n_variants"),
            F.sum("occ").alias("occurrences"),
        )
        .where(F.col("n_variants") >= 2)
    )


def entity_lexicon(lines: DataFrame) -> DataFrame:
    """Every entity term with its kind, symbol and surface look-alikes.

    A look-alike is a non-entity term that becomes the entity term after
    dropping one leading '(' and any trailing ',', '.', ')' or carriage
    returns, or after lower-casing its first character. Look-alikes are
    matched by an equi-join on those two keys, never by comparing pairs.
    """
    vocab = term_totals(lines).withColumnRenamed("occurrences", "occ")
    entities = vocab.where(is_entity("term")).select("term")
    others = vocab.where(~is_entity("term"))
    stripped = F.regexp_replace(F.regexp_replace("term", r"\A\(", ""), r"[,.)\r]+\z", "")
    first_lower = F.concat(F.lower(F.substring("term", 1, 1)), F.expr("substring(term, 2)"))
    keyed = (
        others.select(stripped.alias("key"), F.col("term").alias("lookalike"), "occ")
        .unionByName(others.select(first_lower.alias("key"), F.col("term").alias("lookalike"),
                                   "occ"))
        .distinct()
    )
    matches = entities.join(keyed, entities["term"] == keyed["key"]).select(
        "term", "lookalike", "occ"
    )
    grouped = matches.groupBy("term").agg(
        F.array_sort(F.collect_list("lookalike")).alias("lookalikes"),
        F.sum("occ").alias("lookalike_occurrences"),
    )
    return entities.join(grouped, "term", "left").select(
        "term",
        entity_kind("term").alias("kind"),
        entity_symbol("term").alias("symbol"),
        F.coalesce("lookalikes", F.array().cast("array<string>")).alias("lookalikes"),
        F.coalesce("lookalike_occurrences", F.lit(0)).cast("long").alias("lookalike_occurrences"),
    )
