"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every linked node but the smallest of its component: ``node`` and ``root``, that smallest node.

    Alternates the large-star and small-star steps: every node hands its
    larger, then its smaller neighbours to the smallest one. The number of
    steps grows with the logarithm of the longest chain, and links never leave
    the executors; each step is written to the shared checkpoint folder.
    """
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
                 .unionByName(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct())
        large = saved(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = saved(small, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
