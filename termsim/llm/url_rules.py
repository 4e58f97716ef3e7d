"""Judge page URLs by a list of allow and block rules.

A rule names a host and a path. It fits its host and all subdomains if the
URL's path starts with the rule's path, and the longest fitting rule decides. A
URL that no rule fits gets the default verdict.

Few URLs of a crawl are listed, so a Bloom filter over the listed (host, path)
pairs goes first. It is blocked: one hash picks a 64-bit block and four more
pick bits in it, so a lookup reads one number. Everything that the filter lets
pass goes to an exact join with the rules, which drops its false positives. The
filter's size has a fixed upper bound, whatever the length of the list; a list
that fills it only lets more URLs through to the join.

Defined cases: a URL that is null or has no ``://`` has an empty host and path
and fits no rule. Rules that are listed twice count once; if a pair is both
allowed and blocked, it is blocked. Rows that repeat both id and URL come back
once. Only the named columns are read, so any others may be present.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_RULE = 16
MAX_BLOCKS = 1 << 20

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), host, path), F.lit(blocks))


def _bits(host: Column, path: Column) -> Column:
    h = F.xxhash64(F.lit(1), host, path)
    one = F.lit(1).cast("long")
    bit = lambda k: F.call_function(
        "shiftleft", one, F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
    )
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def blocked_bloom(rules: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter's blocks, a long of 64 bits each, as an array."""
    filled = rules.groupBy(_block(F.col("host"), F.col("path"), blocks).alias("block")).agg(
        F.bit_or(_bits(F.col("host"), F.col("path"))).alias("bits")
    )
    entries = F.map_from_entries(F.collect_list(F.struct("block", "bits")))
    return filled.agg(entries.alias("m")).select(
        F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")),
            lambda i: F.coalesce(F.try_element_at("m", i), F.lit(0).cast("long")),
        ).alias("blocks")
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` of every URL.

    ``rules`` has string columns ``host``, ``path`` and ``verdict``.
    """
    listed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    size = listed.agg(F.count("*"), F.collect_set(F.length("path"))).first()
    blocks = min(MAX_BLOCKS, max(1, size[0] * BITS_PER_RULE // 64 + 1))
    bloom = blocked_bloom(listed, blocks)
    urls = pages.select(
        F.col(id_col).alias("page"),
        F.xxhash64(url_col).alias("version"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
    )
    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    lengths = F.array(*[F.lit(n) for n in sorted(size[1])]).cast("array<int>")
    paths = F.transform(
        F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n)
    )
    pairs = F.flatten(
        F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("host"), p.alias("path"))))
    )
    filled = urls.withColumn("filter", bloom.scalar())

    def possible(pair: Column) -> Column:
        mask = _bits(pair["host"], pair["path"])
        stored = F.get("filter", _block(pair["host"], pair["path"], blocks).cast("int"))
        return stored.bitwiseAND(mask) == mask

    candidates = filled.select(
        "page", "version", "host", "path", F.explode_outer(F.filter(pairs, possible)).alias("pair")
    )
    exact = listed.select(
        F.struct("host", "path").alias("pair"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
    )
    # URLs that the filter rejects have no pair and stay out of the join.
    rejected = candidates.where("pair IS NULL").drop("pair")
    return (
        candidates.where("pair IS NOT NULL")
        .join(exact, "pair", "left")
        .drop("pair")
        .unionByName(rejected, allowMissingColumns=True)
        .groupBy("page", "version")
        .agg(F.first("host").alias("host"), F.first("path").alias("path"), F.max("found").alias("found"))
        .select(
            F.col("page").alias(id_col),
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URLs of all pages by the standing rules."""
    values = ", ".join(f"('{h}', '{p}', '{v}')" for h, p, v in RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
