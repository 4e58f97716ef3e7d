"""Cluster vectors around moving centroids, measuring only the unclear ones anew.

This is k-means in whole numbers: vectors are scaled and rounded down, so sums,
centroids and squared distances are exact and do not depend on how rows are
spread over machines. Each round assigns every vector to its nearest centroid
(the one with the smaller number if two are as near) and moves every centroid
to the mean of its vectors, rounded down.

A vector remembers a lower bound on its distance to all centroids but its own.
When centroids move, the bound has to be loosened, at most by the longest
move. It is loosened by less: the vectors of a cluster lie in a sphere around
its centroid, and in the plane through the sphere's centre and the path of
another centroid, the tangent to the sphere limits how much of the path can lead
towards any vector in it. Only vectors that may have come nearer to another
centroid are measured against all of them.

Defined cases: vectors that are null, have another number of components, or
hold null, non-finite or huge ones (where a squared distance would not fit into
64 bits) are left out. Rows that repeat an id are vectors of their own. With
fewer vectors than clusters there are as many clusters as vectors, and an empty
table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.sources.shared import stored

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
DIMENSIONS = 64
PATH_PIECES = 8

ASSIGNED = "id long, point array<int>, cluster int, distance long, others double"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``point``, the scaled components rounded down, of all usable vectors."""
    limit = 2.0 ** ((60 - int(np.ceil(np.log2(dimensions)))) // 2 - 1) / scale
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)) & ~F.isnan(x))
    return (
        vectors.where((F.size(vector_col) == dimensions) & usable)
        .select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point"),
        )
    )


def approach_bounds(centres: np.ndarray, moved: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """How much nearer each moving centroid (column) can come to any vector of each cluster (row).

    At a place on the path, the distance to a vector shrinks by the cosine of the
    angle between path and vector. The tangent to the cluster's sphere gives the
    smallest such angle, which only grows along the path, so the angle at the
    start of each piece of the path bounds the whole piece.
    """
    path = moved - centres
    length = np.sqrt((path**2).sum(axis=1))
    heading = path / np.maximum(length, 1e-300)[:, None]
    apart = centres[:, None, :] - centres[None, :, :]
    along = (apart * heading).sum(axis=2)
    aside = np.sqrt(np.maximum((apart**2).sum(axis=2) - along**2, 0))
    nearer = np.zeros_like(along)
    for piece in range(PATH_PIECES):
        ahead = along - length * piece / PATH_PIECES
        away = np.hypot(ahead, aside)
        outside = away > reach[:, None]
        half = np.arcsin(np.minimum(reach[:, None] / np.where(outside, away, 1), 1))
        angle = np.where(outside, np.maximum(np.arctan2(aside, ahead) - half, 0), 0)
        nearer += length / PATH_PIECES * np.cos(angle)
    return nearer


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole vectors, in 64-bit integers."""
    largest = max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0))
    # Products in double precision are exact while their sums stay below 2^53.
    kind = np.float64 if 4 * largest * largest * points.shape[1] < 2**53 else np.int64
    points, centres = points.astype(kind), centres.astype(kind)
    squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return (squares - 2 * (points @ centres.T)).astype(np.int64)


def _assign(batches: Iterator[pa.RecordBatch], centres: np.ndarray, nearer: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Move vectors to their nearest centroid; ``nearer`` loosens the bounds of each cluster."""
    for batch in batches:
        if not batch.num_rows:
            continue
        points = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
        if nearer is None:
            cluster = np.zeros(len(points), np.int64)
            distance = np.zeros(len(points), np.int64)
            others = np.full(len(points), -np.inf)
        else:
            cluster = batch.column("cluster").to_numpy().astype(np.int64)
            distance = ((points - centres[cluster]) ** 2).sum(axis=1)
            others = batch.column("others").to_numpy() - nearer[cluster]
        unclear = np.flatnonzero(np.sqrt(distance) >= others)
        if len(unclear):
            found = squared_distances(points[unclear], centres)
            best = found.argmin(axis=1)
            at = np.arange(len(unclear))
            cluster[unclear], distance[unclear] = best, found[at, best]
            rest = found.astype(np.float64)
            rest[at, best] = np.inf
            others = others.copy()
            # A little less than the true distance, so that rounding never decides.
            others[unclear] = np.sqrt(rest.min(axis=1)) * (1 - 1e-9) - 1e-9
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("point"),
                pa.array(cluster, pa.int32()),
                pa.array(distance, pa.int64()),
                pa.array(others, pa.float64()),
            ],
            names=["id", "point", "cluster", "distance", "others"],
        )


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = 1,
) -> tuple[DataFrame, list[list[int]]]:
    """Return the vectors with their cluster and squared distance, and the final centroids.

    First centroids are the vectors whose ids have the smallest hashes under
    ``seed``. Only centroids and one row of sums per cluster reach the driver.
    """
    points = whole_vectors(vectors, id_col, vector_col, dimensions, scale)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(F.asc_nulls_last(lot), "point").limit(clusters).select("point").collect()
    centres = np.array([r.point for r in first], np.int64).reshape(len(first), dimensions)
    assigned, nearer = points, None
    for turn in range(rounds + 1 if first else 0):
        assigned = stored(
            assigned.mapInArrow(lambda batches, c=centres, n=nearer: _assign(batches, c, n), ASSIGNED), "clusters"
        )
        if turn == rounds:
            break
        sums = assigned.groupBy("cluster").agg(
            F.count("*"), F.max("distance"), *[F.sum(F.get("point", F.lit(i))) for i in range(dimensions)]
        )
        moved, reach = centres.copy(), np.zeros(len(centres))
        for cluster, count, farthest, *totals in sums.collect():
            moved[cluster] = [total // count for total in totals]
            reach[cluster] = np.sqrt(farthest) * (1 + 1e-9)
        bounds = approach_bounds(centres.astype(np.float64), moved.astype(np.float64), reach)
        np.fill_diagonal(bounds, -np.inf)
        nearer, centres = bounds.max(axis=1) + 1e-6, moved
    if not first:
        assigned = points.selectExpr("*", "0 AS cluster", "0L AS distance")
    return assigned.select(F.col("id").alias(id_col), "cluster", "distance"), centres.tolist()


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings; each row also tells its cluster's centroid hash and the spread of cluster and whole."""
    found, centres = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster, so the broadcast is bounded by their number.
    return found.join(F.broadcast(spread), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        spread.agg(F.sum("cluster_inertia")).scalar().alias("inertia"),
        F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"),
    )
