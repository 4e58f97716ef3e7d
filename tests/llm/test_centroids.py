"""Clusters against plain k-means, and the bounds against points drawn at random."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from termsim.llm.centroids import approach_bounds, cluster_vectors


def plain_clusters(rows, clusters, rounds, dimensions, scale):
    kept = [
        (i, [math.floor(scale * float(np.float32(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in first[:clusters]]
    for turn in range(rounds + 1):
        found = []
        for i, v in kept:
            gaps = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centres]
            found.append((i, gaps.index(min(gaps)), min(gaps)))
        if turn == rounds:
            return sorted(found), centres
        for k in range(len(centres)):
            own = [v for (_, v), f in zip(kept, found, strict=True) if f[1] == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]


@pytest.mark.parametrize(("dimensions", "rounds", "size"), [(8, 3, 1.0), (2, 6, 1.0), (3, 3, 5e5)])
def test_clusters_match_plain_kmeans(spark, dimensions, rounds, size):
    draw = np.random.default_rng(dimensions)
    heaps = draw.normal(size=(9, dimensions)) * size
    vectors = (heaps[draw.integers(0, 9, 1500)] + draw.normal(scale=0.3 * size, size=(1500, dimensions))).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(7, rows[7][1]), (2000, None), (2001, []), (2002, [1.0] * (dimensions + 1)), (2003, [float("nan")] * dimensions)]
    rows += [(2004, [None] * dimensions), (2005, [float("inf")] * dimensions), (2006, [0.0] * dimensions)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, cluster string, distance int")
    found, centres = cluster_vectors(table.repartition(5), clusters=12, rounds=rounds, dimensions=dimensions)
    expected, final = plain_clusters(rows, 12, rounds, dimensions, 64)
    assert sorted(map(tuple, found.collect())) == expected
    assert centres == final


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    found, centres = cluster_vectors(few, dimensions=2)
    assert sorted(r.distance for r in found.collect()) == [0, 0] and len(centres) == 2
    found, centres = cluster_vectors(few.limit(0), dimensions=2)
    assert found.count() == 0 and centres == []


def test_bounds_hold_and_are_tighter_than_the_whole_move():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(10, 5)) * 4
    moved = centres + draw.normal(size=(10, 5))
    reach = draw.uniform(0, 3, 10)
    bounds = approach_bounds(centres, moved, reach)
    for k in range(10):
        away = draw.normal(size=(4000, 5))
        away *= (reach[k] * draw.uniform(0, 1, 4000) ** 0.2 / np.linalg.norm(away, axis=1))[:, None]
        inside = centres[k] + away
        gap = lambda c: np.linalg.norm(inside[:, None] - c, axis=2)
        assert ((gap(centres) - gap(moved)).max(axis=0) <= bounds[k] + 1e-9).all()
    whole = np.linalg.norm(moved - centres, axis=1)
    assert (bounds <= whole + 1e-9).all() and bounds.mean() < 0.7 * whole.mean()
