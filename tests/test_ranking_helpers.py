"""Distributed ranks and top-k lists equal a brute-force ranking."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from termsim.operators.ranking import rank_rows, top_k_per_group


def made_up_scores(n: int, seed: int = 3):
    """Made-up (group, item, score) rows; group 'hot' holds a third of them,
    and scores repeat so that ties must be broken by item."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else f"g{i % 17}"
        rows.append((group, f"item{i:05d}", float(rng.randint(0, 40)) if i % 11 else None))
    return rows


def test_rank_rows_matches_enumerate(spark):
    rows = made_up_scores(3000)
    df = spark.createDataFrame(rows, "grp string, item string, score double").repartition(7)
    order = [F.desc_nulls_last("score"), F.asc("item")]
    got = [(r.rank_no, r.item) for r in rank_rows(df, order).collect()]
    want = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1]))
    assert got == [(i + 1, r[1]) for i, r in enumerate(want)]


def test_rank_rows_keeps_every_row_of_a_wide_table(spark):
    df = spark.range(200_000).select(
        F.xxhash64("id").alias("score"), F.rand(seed=1).alias("beside_the_order")
    )
    ranks = rank_rows(df.repartition(6), [F.asc("score")]).select("rank_no")
    found = ranks.agg(F.count("*"), F.countDistinct("rank_no"), F.min("rank_no"), F.max("rank_no")).first()
    assert tuple(found) == (200_000, 200_000, 1, 200_000)


def test_top_k_per_group_matches_brute_force(spark):
    rows = made_up_scores(3000)
    df = spark.createDataFrame(rows, "grp string, item string, score double").repartition(5)
    order = [F.desc_nulls_last("score"), F.asc("item")]
    got = sorted(
        (r.grp, r.rank_no, r.item)
        for r in top_k_per_group(df, ["grp"], order, 10, spread_by=F.col("item")).collect()
    )
    want = []
    for g in {r[0] for r in rows}:
        ranked = sorted(
            (r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1])
        )
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked[:10])]
    assert got == sorted(want)
