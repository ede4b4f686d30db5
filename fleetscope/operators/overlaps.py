"""Interval-overlap join: pairs of intervals of one group that meet in time.

Comparing all intervals of a group with each other grows with the square of its
size. Here time is cut into cells: an interval lies in every cell that it reaches,
and looks there for others that start in the cell. A pair is thus found once, in
the cell in which its later interval starts, whatever the size of the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import utc


def meeting_pairs(
    intervals: DataFrame, group: str, item: str, start: str, end: str, within: str = "0 seconds", cell: str = "1 hour"
) -> DataFrame:
    """Pairs of intervals of one ``group`` and different ``item``s that overlap or nearly do.

    Intervals include both ends. With ``within``, pairs less than that apart count
    too. Each pair is one row: the group, then ``first`` and ``second``, structs of
    item, start and end, the smaller item first, and ``apart_us``, the microseconds
    between the two (0 if they share a moment). Rows without a group, item, start or
    end are dropped; repeated intervals each make their own pairs.
    """
    width = F.lit(utc.interval_micros(cell))
    # "Less than" on whole microseconds: one microsecond less is still within reach.
    reach = F.lit(max(utc.interval_micros(within) - 1, 0))
    known = intervals.select(
        group,
        F.struct(item, start, end).alias("own"),
        F.unix_micros(start).alias("from"),
        F.unix_micros(end).alias("to"),
    ).where(F.col(group).isNotNull() & F.col(f"own.{item}").isNotNull() & (F.col("to") >= F.col("from")))
    cells = F.sequence(F.floor(F.col("from") / width), F.floor((F.col("to") + reach) / width))
    earlier = known.select(
        group, F.explode(cells).alias("cell"), F.col("own").alias("a"), F.col("from").alias("a_from"), F.col("to").alias("a_to")
    )
    later = known.select(
        group, F.floor(F.col("from") / width).alias("cell"), F.col("own").alias("b"), F.col("from").alias("b_from")
    )
    smaller = F.col(f"a.{item}") < F.col(f"b.{item}")
    in_order = (F.col("a_from") < F.col("b_from")) | ((F.col("a_from") == F.col("b_from")) & smaller)
    near = F.col("b_from") <= F.col("a_to") + reach
    pairs = earlier.join(later, [group, "cell"]).where((F.col(f"a.{item}") != F.col(f"b.{item}")) & in_order & near)
    return pairs.select(
        group,
        F.when(smaller, F.col("a")).otherwise(F.col("b")).alias("first"),
        F.when(smaller, F.col("b")).otherwise(F.col("a")).alias("second"),
        F.greatest(F.col("b_from") - F.col("a_to"), F.lit(0)).alias("apart_us"),
    )
