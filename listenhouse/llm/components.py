"""Connected components of a graph given as an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node ``root``, for all nodes but the roots.

    ``edges`` has two long columns ``a`` and ``b``, in any order and repetition. In turns,
    every node's larger neighbours and then its smaller ones are tied to the smallest
    neighbour, until each component is a star. A node with many neighbours is summed up
    before it is shuffled.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        near = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(near, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = inner.union(near.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
