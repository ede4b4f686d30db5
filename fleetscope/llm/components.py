"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.texts import saved


def _state(links: DataFrame) -> tuple:
    code = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(code)).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for linked nodes.

    ``links`` has long columns ``a`` and ``b``. Each round hangs the larger
    neighbours of every node on its smallest one, and then the smaller ones, so
    that long chains shrink quickly. Only minima are grouped: no node's
    neighbours ever meet in one task.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.unionByName(least.withColumnRenamed("m", "b")).where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
