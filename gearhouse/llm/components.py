"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.llm.staging import stage


def _to_least_neighbour(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the least node among them and itself.

    ``edges`` has (a, b). With ``larger_only``, only neighbours above the node are moved; else
    each node sees only its smaller neighbours and moves with them. Either keeps components.
    """
    if larger_only:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = seen.groupBy("a").agg(F.min("b").alias("least"))
    pointed = seen.join(least, "a")
    if larger_only:
        moved = pointed.filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = pointed.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); ``root`` is the least node it reaches.

    Each round is written to the checkpoint folder. Nodes are combined before the join, so a hub
    costs its least neighbour per task, and a skewed hub's edges are split by Spark. An empty
    edge table gives an empty result; loops and repeated edges change nothing.
    """
    edges = stage(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = stage(_to_least_neighbour(_to_least_neighbour(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
