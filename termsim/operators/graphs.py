"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.sources.shared import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node of its component.

    ``links`` has columns ``a`` and ``b`` of one orderable type; the result has
    ``node`` and ``component``. Nodes without links to others do not appear.

    Each round lets every node adopt the first of its neighbours and itself,
    then contracts the graph to the adopted nodes. Nodes are compared by value
    in the first round, which settles stars at once, and by a fresh hash
    afterwards, so that long chains shrink by a constant share each round.
    Only the shrinking links are stored between rounds. Each round also stores
    who adopted whom; the chain of adoptions is followed once, at the end.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select("a", "b").distinct().checkpoint()
    adoptions: list[DataFrame] = []
    while not edges.isEmpty():
        salt = F.lit(len(adoptions))
        rank = (lambda c: F.col(c)) if not adoptions else (lambda c, s=salt: F.xxhash64(s, c))
        adopted = (
            edges.union(edges.select("b", "a"))
            .groupBy("a")
            .agg(F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("node"))).alias("first"))
            .select(
                F.col("a").alias("node"),
                F.when(F.col("first.rank") < rank("a"), F.col("first.node")).otherwise(F.col("a")).alias("label"),
            )
            .checkpoint()
        )
        adoptions.append(adopted)
        edges = (
            edges.join(adopted.select(F.col("node").alias("a"), F.col("label").alias("la")), "a")
            .join(adopted.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
            .where("la <> lb")
            .select(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not adoptions:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    members = adoptions[0]
    for adopted in adoptions[1:]:
        step = adopted.select(F.col("node").alias("label"), F.col("label").alias("next"))
        members = members.join(step, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    members = members.checkpoint()
    smallest = members.groupBy("label").agg(F.min("node").alias("component"))
    return members.join(smallest, "label").select("node", "component")
