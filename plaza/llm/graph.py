"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaza.llm.common import settle


def order(node: str, rounds: int) -> Column:
    """The place of a node in the order of one round."""
    return F.struct(F.xxhash64(F.lit(rounds), node).alias("h"), F.col(node).alias("n"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; a component is named by its smallest node.

    ``edges`` has two bigint columns, ``a`` and ``b``. In each round every node
    joins the one among its neighbours and itself that a hash of that round
    puts first; joined nodes become one, and edges within it vanish. That
    leaves a fixed share of the nodes at most, so rounds grow with the
    logarithm of the graph, for long chains too. Nothing but the question
    whether edges are left comes to the driver.
    """
    left = settle(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "edges")
    labels = None
    rounds = 0
    while not left.isEmpty():
        rounds += 1
        both = left.select("a", "b").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order("b", rounds)).alias("m")).select("a", F.least("m", order("a", rounds))["n"].alias("to"))
        first = settle(first, "joins")
        if labels is None:
            labels = first.select(F.col("a").alias("node"), "to")
        else:
            moved = labels.join(first.select(F.col("a").alias("to"), F.col("to").alias("_to")), "to", "left")
            labels = settle(moved.select("node", F.coalesce("_to", "to").alias("to")), "labels")
        ends = left.join(first, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(first, "a").select("x", F.col("to").alias("y"))
        left = settle(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(names, "to").select("node", "component")
