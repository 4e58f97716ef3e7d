"""Link vectors whose cosine similarity is at least 0.95.

Vectors are scaled to length one, where a cosine bound is a bound on distance.
They hang below a few spread-out centres, fitted on a bounded sample. A node
with many vectors is stored as several trees, so no task ever holds a whole
node, and two nodes too far apart never meet.

Two trees that meet are compared by matrix products, a block of rows at a time.
Products in single precision, with room for their rounding, drop almost all
pairs; double precision decides on the rest. The result is exact. The products
grow with the square of the number of vectors that no centre keeps apart.

Each pair of trees reports counts and the edges of a spanning forest, never
all its links, so a dense group costs rows in proportion to its size.

Defined cases: vectors that are null, zero, or hold null or non-finite numbers
link with nothing, nor do vectors of different lengths. Equal vectors link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsim.llm.components import connected_components
from termsim.sources.shared import checkpoint_root

COSINE = 0.95
TOP_NODES = 16
SAMPLE_VECTORS = 512
TREE_VECTORS = 16384
BLOCK_ROWS = 512


def top_centres(sample: np.ndarray, nodes: int) -> np.ndarray:
    """Spread-out vectors of the sample: each the farthest from all before."""
    chosen = [0]
    nearest = sample @ sample[0]
    while len(chosen) < min(nodes, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def block_links(left: np.ndarray, right: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all linked pairs between two sets of unit vectors, by blocks of rows."""
    rough_left, rough_right = left.astype(np.float32), right.astype(np.float32).T
    rough = np.float32(cosine - (left.shape[1] + 8) * np.finfo(np.float32).eps)
    for start in range(0, len(left), BLOCK_ROWS):
        near = rough_left[start : start + BLOCK_ROWS] @ rough_right >= rough
        rows, columns = np.divmod(np.flatnonzero(near), len(right))
        if len(rows):
            rows, columns = np.unique(rows) + start, np.unique(columns)
            a, b = np.nonzero(left[rows] @ right[columns].T >= cosine)
            yield rows[a], columns[b]


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first position of each position's group, once the links ``a`` to ``b`` are added."""
    a, b = group[a], group[b]
    label = np.arange(len(group))
    while True:
        apart = label[a] != label[b]
        if not apart.any():
            return label[group]
        a, b = label[a[apart]], label[b[apart]]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = COSINE,
    top_nodes: int = TOP_NODES,
    tree_vectors: int = TREE_VECTORS,
) -> DataFrame:
    """Return id, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``n_links`` counts the other vectors at or above the bound, and a component
    is named after its smallest id, whose vector is the one kept.
    """
    checkpoint_root(vectors.sparkSession)
    values = F.col(vector_col).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = sound & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"))
    # Single-precision vectors travel as they are, in half the space.
    single = vectors.schema[vector_col].dataType == T.ArrayType(T.FloatType())
    sent_as = F.col(vector_col) if single else values
    good = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), sent_as.alias("v"), F.size(values).alias("dim"))
    sample = good.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toPandas()
    if sample.empty:
        return rows.select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    centres = {d: top_centres(_unit(g["v"]), top_nodes) for d, g in sample.groupby("dim")}

    @F.pandas_udf("struct<node int, gap double>")
    def nearest(v: pd.Series, dim: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"node": np.zeros(len(v), np.int32), "gap": np.full(len(v), 2.0)})
        for d in dim.unique():
            if d in centres:
                here = (dim == d).to_numpy()
                near = _unit(v[here]) @ centres[d].T
                out.loc[here, "node"] = near.argmax(axis=1).astype(np.int32)
                out.loc[here, "gap"] = _distance(near.max(axis=1))
        return out

    dealt = good.withColumn("top", nearest("v", "dim")).select("id", "v", "dim", "top.node", "top.gap").checkpoint()
    nodes = dealt.groupBy("dim", "node").agg(F.count("*").alias("n"), F.max("gap").alias("reach"))
    nodes = nodes.withColumn("trees", F.ceil(F.col("n") / tree_vectors).cast("int"))

    @F.pandas_udf("double")
    def centre_gap(dim: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(
            [
                float(np.linalg.norm(centres[d][i] - centres[d][j])) if d in centres else 0.0
                for d, i, j in zip(dim, a, b, strict=True)
            ]
        )

    other = nodes.select("dim", F.col("node").alias("other"), F.col("reach").alias("far"), F.col("trees").alias("others"))
    bound = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    meetings = (
        nodes.join(other, "dim")
        .where(centre_gap("dim", "node", "other") <= F.col("reach") + F.col("far") + bound)
        .select("dim", "node", "trees", "other", "others")
    )
    # Every vector goes to each meeting of its own tree with another or itself.
    tree = F.pmod(F.xxhash64("id"), F.col("trees")).cast("int")
    own, partner = F.struct("node", "tree"), F.struct(F.col("other").alias("node"), F.col("peer").alias("tree"))
    sent = (
        dealt.select("id", "v", "dim", "node")
        .join(F.broadcast(meetings), ["dim", "node"])  # at most top_nodes squared rows for each length
        .withColumn("tree", tree)
        .withColumn("peer", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .select("dim", F.least(own, partner).alias("a"), F.greatest(own, partner).alias("b"), (own <= partner).alias("first"), "id", "v")
    )

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")  # so that a group is named after its smallest id
        first, ids = table["first"].to_numpy(), table["id"].to_numpy()
        points = _scaled(table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        alone = bool(first.all())  # a tree that meets itself is sent once
        one = np.flatnonzero(first)
        two = one if alone else np.flatnonzero(~first)
        degree, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in block_links(points[one], points[two], cosine) if len(one) and len(two) else ():
            a, b = one[a], two[b]
            if alone:
                a, b = a[a != b], b[a != b]
            else:
                degree += np.bincount(b, minlength=len(ids))
            degree += np.bincount(a, minlength=len(ids))
            group = _join_groups(group, a, b)
        linked = degree > 0
        return pa.table({"id": ids[linked], "n": degree[linked], "root": ids[group[linked]]})

    found = sent.groupBy("dim", "a", "b").applyInArrow(meet, "id long, n long, root long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "id")
    return (
        rows.select("id")
        .join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.equal_null("id", component).alias("kept"),
        )
    )


def _scaled(points: np.ndarray) -> np.ndarray:
    points = points.astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _unit(vectors: pd.Series) -> np.ndarray:
    return _scaled(np.stack(vectors.to_numpy()))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.95."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
