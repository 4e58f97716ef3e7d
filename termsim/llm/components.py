"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component``. Nodes without links to others do not appear.

    Each round lets every node adopt the first of its neighbours and itself,
    then contracts the graph to the adopted nodes. Nodes are compared by value
    in the first round, which settles stars at once, and by a fresh hash
    afterwards, so that long chains shrink by a constant share each round.
    Tables are checkpointed between rounds: joins then read stored rows on both
    sides, and Spark can split a node that holds a large share of the links.
    """
    edges = links.where("a <> b").select("a", "b").distinct().checkpoint()
    members = None
    turn = 0
    while not edges.isEmpty():
        rank = (lambda c: F.col(c)) if turn == 0 else (lambda c, t=turn: F.xxhash64(F.lit(t), c))
        best = (
            edges.union(edges.select("b", "a"))
            .groupBy("a")
            .agg(F.min(rank("b")).alias("first"), F.min_by("b", rank("b")).alias("b"))
            .select(
                F.col("a").alias("node"),
                F.when(F.col("first") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("label"),
            )
            .checkpoint()
        )
        if members is None:
            members = best
        else:
            step = best.select(F.col("node").alias("label"), F.col("label").alias("next"))
            members = members.join(step.hint("merge"), "label", "left").select(
                "node", F.coalesce("next", "label").alias("label")
            ).checkpoint()
        edges = (
            edges.join(best.select(F.col("node").alias("a"), F.col("label").alias("la")).hint("merge"), "a")
            .join(best.select(F.col("node").alias("b"), F.col("label").alias("lb")).hint("merge"), "b")
            .where("la <> lb")
            .select(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b"))
            .distinct()
            .checkpoint()
        )
        turn += 1
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    smallest = members.groupBy("label").agg(F.min("node").alias("component")).checkpoint()
    return members.join(smallest.hint("merge"), "label").select("node", "component")
