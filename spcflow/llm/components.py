"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spcflow.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``links``
    (integer columns ``a`` and ``b``). Links from a node to itself count for nothing.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones. The number of links never grows, long chains
    shrink quickly, and no component is ever gathered in one place.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a <> b").distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        passed = (both.filter("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = passed.groupBy("a").agg(F.min("b").alias("m"))
        edges = stage(passed.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), "m")
                      .union(least).toDF("a", "b").distinct(), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b")).distinct()
