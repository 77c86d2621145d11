"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.storage import stored


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Links every neighbour of a node to the smallest of them, the node included."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    return edges.join(smallest, "a")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but roots.

    ``edges`` has the numbers ``a`` and ``b``. Rounds of two steps turn each
    component into a star around its smallest node: first every larger
    neighbour of a node moves to the smallest one, then every smaller one
    does. The number of rounds grows with the logarithm of a component's size.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = _toward_smallest(large)
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
