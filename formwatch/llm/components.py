"""Connected components of a large graph by alternating star contraction.

Each round points every node at the smallest node it can see, first among all
its neighbours and then among its smaller ones. The number of rounds grows with
the logarithm of a component's size. Only edge tables move between rounds; they
are written to the shared folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.session import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Join each edge (a, b) to the smallest b of its a, column ``low``."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    seen = _smallest_neighbour(both).select("a", "b", F.least("a", "low").alias("low"))
    return seen.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    seen = _smallest_neighbour(edges)
    moved = seen.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(seen.select("a", F.col("low").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it is linked to.

    Returns (node, root) for nodes with an edge other than to themselves, the
    root itself left out. Repeated edges and either direction are fine.
    """
    star = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before, now = None, _signature(star)
    while now != before:
        star = stored(_small_star(_large_star(star)), "components")
        before, now = now, _signature(star)
    return star.select(F.col("a").alias("node"), F.col("b").alias("root"))
