"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.work import checkpointed


def _star(edges: DataFrame) -> DataFrame:
    """Link the greater neighbours of each node to its least neighbour.

    The least neighbours are a table of their own, so that the join with a
    node of very many edges can be split."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = checkpointed(both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _gather(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = checkpointed(edges.groupBy("a").agg(F.min("b").alias("least")))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
    return moved.union(least.select("a", "least")).distinct()


def components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node`` and ``component``, the least node that it is linked with.

    Alternating two local rearrangements turns every component into a star
    around its least node, in a number of turns that grows with the logarithm
    of its size.  Nodes without a link are not returned.
    """
    edges = checkpointed(links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).filter("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
        edges = checkpointed(_gather(_star(edges)))
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
