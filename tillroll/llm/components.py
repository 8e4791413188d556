"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import settled


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours (``both_ways``: the larger ones; else the smaller) to its least neighbour."""
    near = links.union(links.select("low", "high")) if both_ways else links
    near = near.toDF("node", "other")
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    moved = near.join(least, "node")
    if both_ways:
        return moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    kept = moved.where("other != least").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return kept.union(least.select(F.col("node").alias("high"), F.col("least").alias("low")))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every node that has a link to another: ``node`` and ``component``, the least node it reaches.

    Only minima and joins are used, so a node with very many links is summed
    up before it is shuffled, and Spark can split its share of a join. The
    number of steps grows with the logarithm of the number of nodes.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = settled(links.where("high > low").distinct())
    before = None
    while True:
        links = settled(_to_least(_to_least(links, True).distinct(), False).where("high > low").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
