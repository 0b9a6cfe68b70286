"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachflow.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns ``a``, ``b``: bigint).

    Returns ``node`` and ``component``, the smallest node it can reach.
    In each round every node moves to the neighbour that comes first in a
    scrambled order, and the links move along.  Scrambling keeps long chains
    short, so the rounds grow with the logarithm of the number of nodes.
    Hot nodes cost one partial minimum per task.
    """
    # xxhash64 with a fixed seed; the node itself settles equal hashes.
    def key(node):
        return F.struct(F.xxhash64(node).alias("order"), node.alias("node"))

    edges = stored(
        links.where("a <> b").select(key(F.col("a")).alias("a"), key(F.col("b")).alias("b")).distinct()
    )
    places = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(
            both.groupBy("a").agg(F.min("b").alias("b")).select(
                F.col("a").alias("source"), F.least("a", "b").alias("target")
            )
        )
        if places is None:
            places = moves.select(F.col("source").alias("node"), F.col("target").alias("place"))
        else:
            places = stored(
                places.join(moves, places["place"] == moves["source"], "left").select(
                    "node", F.coalesce("target", "place").alias("place")
                )
            )
        left = moves.select(F.col("source").alias("a"), F.col("target").alias("new_a"))
        right = moves.select(F.col("source").alias("b"), F.col("target").alias("new_b"))
        edges = stored(
            edges.join(left, "a")
            .join(right, "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
    if places is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    smallest = places.groupBy("place").agg(F.min("node.node").alias("component"))
    return stored(places).join(smallest, "place").select(F.col("node.node").alias("node"), "component")
