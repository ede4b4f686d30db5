"""Ranks over a whole table without putting it in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(rows: DataFrame, by: Column, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with ``n_below``, ``n_equal`` and ``n_above``: how many rows have such a ``by``.

    Equal values are counted first, so any number of ties is one row. The values are
    dealt out by range; each range then only needs the number of rows in those before
    it. ``materialize`` (such as ``DataFrame.checkpoint``) must fix which range a
    value is in. Rows whose ``by`` is null are dropped.
    """
    valued = rows.withColumn("__by", by).where(F.col("__by").isNotNull())
    values = valued.groupBy("__by").agg(F.count(F.lit(1)).alias("__n")).repartitionByRange("__by")
    values = materialize(values.withColumn("__range", F.spark_partition_id()))
    # One row for each range.
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("__range").agg(F.sum("__n").alias("__rows"))
    ranges = ranges.select(
        "__range",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"),
        F.sum("__rows").over(Window.partitionBy()).alias("__all"),
    )
    inside = Window.partitionBy("__range").orderBy("__by").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("__before") + F.coalesce(F.sum("__n").over(inside), F.lit(0))
    ranked = values.join(F.broadcast(ranges), "__range").select(
        "__by", below.alias("n_below"), F.col("__n").alias("n_equal"), (F.col("__all") - below - F.col("__n")).alias("n_above")
    )
    return valued.join(ranked, "__by").drop("__by")
