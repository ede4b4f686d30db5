"""Ordered per-car scans (trips and alert streaks) that stay balanced under skew.

A window partitioned by car would put a car's whole history in one task,
and one test car can send a large share of all messages. Here each car's
timeline is cut into time buckets. Row-level work runs in windows over
(car, bucket), so one task holds at most one bucket of one car. Each bucket
is reduced to segments; only its first and last segment can link to other
buckets, and those edge segments (at most two per car and bucket) are
stitched in a per-car window. The readings are read and shuffled once when
the segments are materialized (``materialize``, e.g. ``DataFrame.checkpoint``)
so that the inner and edge branches read them instead of recomputing them.
The answer does not depend on the bucket size; a smaller bucket only means
smaller tasks and more edge segments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import utc

_T = "__t"
_BUCKET = "__bucket"


def _bucketed(rows: DataFrame, bucket: str) -> DataFrame:
    width = utc.interval_micros(bucket)
    return rows.withColumn(_T, F.unix_micros("event_time")).withColumn(_BUCKET, F.floor(F.col(_T) / F.lit(width)))


def _split_edges(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a bucket's segments into inner ones and its (at most two) edge ones.

    The opening segment (before the bucket's first local boundary) and the
    trailing one (from its last boundary) can link to other buckets; every
    other segment lies between two boundaries of the same bucket and is
    complete. Marking uses a window over (car, bucket), the partitioning the
    segments already have, so it adds no shuffle.
    """
    last_local = F.max("__local").over(Window.partitionBy("car_id", _BUCKET))
    marked = segments.withColumn(
        "__edge", F.col("__local").isNull() | (F.col("__local") == last_local)
    )
    return marked.where(~F.col("__edge")).drop("__edge"), marked.where(F.col("__edge")).drop("__edge")


def _edge_order() -> Window:
    """A car's edge segments in time order: bucket, then its opening segment first.

    At most two rows per car and bucket, so a car's window holds at most
    twice its number of buckets.
    """
    return (
        Window.partitionBy("car_id")
        .orderBy(_BUCKET, F.col("__local").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )


Materialize = Callable[[DataFrame], DataFrame]


def trips(
    flagged: DataFrame,
    gap: str = "5 minutes",
    bucket: str = "1 hour",
    materialize: Materialize | None = None,
    maxima: Sequence[str] = ("speed",),
) -> DataFrame:
    """Split each car's readings into trips separated by pauses longer than ``gap``.

    A reading starts a trip when it comes more than ``gap`` after the car's
    previous reading (equal times stay together). Inside a bucket, readings
    are cut into segments at the trip starts found there. A segment between
    two such starts is a whole trip. A bucket's opening segment continues
    the trip still open unless the pause before it is longer than ``gap``,
    and its trailing segment may continue into later buckets; those edge
    segments (at most two per bucket) are linked in a per-car window, so no
    task ever holds more than one bucket of readings. ``maxima`` names the
    columns whose highest value in the trip is returned, as ``max_`` columns.
    """
    gap_us = F.lit(utc.interval_micros(gap))
    rows = _bucketed(flagged.where(F.col("event_time").isNotNull()), bucket)
    in_bucket = Window.partitionBy("car_id", _BUCKET).orderBy(_T)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(_T).over(in_bucket)
    rows = rows.withColumn("__start_here", F.when(prev.isNotNull() & (F.col(_T) - prev > gap_us), F.col(_T)))
    rows = rows.withColumn("__local", F.max("__start_here").over(so_far))

    # Same keys as the window's partitioning: no new shuffle of the readings.
    segments = rows.groupBy("car_id", _BUCKET, "__local").agg(
        F.min(_T).alias("__first"),
        F.max(_T).alias("__last"),
        F.min("event_time").alias("trip_start"),
        F.max("event_time").alias("trip_end"),
        F.count(F.lit(1)).alias("n_readings"),
        *[F.max(c).alias(f"max_{c}") for c in maxima],
        F.count_if("is_alert").alias("n_alerts"),
    )
    inner, edges = _split_edges(materialize(segments) if materialize else segments)
    prev_last = F.max("__last").over(_edge_order())
    opening_starts = prev_last.isNull() | (F.col("__first") - prev_last > gap_us)
    edges = edges.withColumn(
        "__own", F.when(F.col("__local").isNotNull(), F.col("__local")).when(opening_starts, F.col("__first"))
    )
    edges = edges.withColumn("__trip", F.coalesce(F.col("__own"), F.max("__own").over(_edge_order())))
    pieces = inner.withColumn("__trip", F.col("__local")).unionByName(edges.drop("__own"))
    return (
        pieces.groupBy("car_id", "__trip")
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            F.sum("n_readings").cast("long").alias("n_readings"),
            *[F.max(f"max_{c}").alias(f"max_{c}") for c in maxima],
            F.sum("n_alerts").cast("long").alias("n_alerts"),
        )
        .drop("__trip")
    )


def streaks(
    flagged: DataFrame, min_len: int = 3, bucket: str = "1 hour", materialize: Materialize | None = None
) -> DataFrame:
    """Runs of consecutive alerting readings of one car, at least ``min_len`` long.

    Rows are ordered by event_time, then event_id, then the other columns; a
    row whose is_alert is false or null ends a run. Inside a bucket every row
    is labelled by the last run-ending row at or before it. Runs between two
    run-ending rows of one bucket are complete; alerting rows before a
    bucket's first run-ending row continue the run open at the end of the
    earlier buckets, found among the edge segments (at most two per bucket).
    """
    others = [c for c in flagged.columns if c not in ("car_id", "event_time", "event_id")]
    order = F.struct("event_time", "event_id", *others)
    rows = _bucketed(flagged.where(F.col("event_time").isNotNull()), bucket).withColumn("__order", order)
    alerting = F.coalesce(F.col("is_alert"), F.lit(False))
    rows = rows.withColumn("__break", F.when(~alerting, F.col("__order")))
    so_far = Window.partitionBy("car_id", _BUCKET).orderBy("__order").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__local", F.max("__break").over(so_far))

    segments = rows.groupBy("car_id", _BUCKET, "__local").agg(
        F.count_if(alerting).alias("n_readings"),
        F.min(F.when(alerting, F.col("event_time"))).alias("streak_start"),
        F.max(F.when(alerting, F.col("event_time"))).alias("streak_end"),
    )
    inner, edges = _split_edges(materialize(segments) if materialize else segments)
    edges = edges.withColumn("__run", F.coalesce(F.col("__local"), F.max("__local").over(_edge_order())))
    pieces = inner.withColumn("__run", F.col("__local")).unionByName(edges)
    return (
        pieces.where(F.col("n_readings") > 0)
        .groupBy("car_id", "__run")
        .agg(
            F.min("streak_start").alias("streak_start"),
            F.max("streak_end").alias("streak_end"),
            F.sum("n_readings").cast("long").alias("n_readings"),
        )
        .where(F.col("n_readings") >= min_len)
        .drop("__run")
    )


def with_neighbour(
    readings: DataFrame, step: int, within: str, columns: Sequence[str], bucket: str = "10 minutes"
) -> DataFrame:
    """Each reading with ``columns`` of its car's reading just before or after it.

    ``step`` is -1 for the reading before and 1 for the one after, by event_time
    and then event_id; ``gap_us`` is the time between the two. The struct
    ``neighbour`` and ``gap_us`` are null where there is none at most ``within``
    away. Work runs per car and time bucket: readings so close to a bucket's edge
    that they matter beyond it are copied there, so no car's history meets in one task.
    """
    width, reach = F.lit(utc.interval_micros(bucket)), utc.interval_micros(within)
    t = F.unix_micros("event_time")
    own, last = F.floor(t / width), F.floor((t - F.lit(step * reach)) / width)
    rows = readings.withColumn(_BUCKET, own).withColumn("__at", F.explode(F.sequence(own, last)))
    order = Window.partitionBy("car_id", "__at").orderBy("event_time", "event_id")
    other = (F.lag if step < 0 else F.lead)(F.struct(F.col("event_time").alias("__time"), *columns)).over(order)
    rows = rows.withColumn("neighbour", other).where(F.col(_BUCKET) == F.col("__at"))
    gap = F.abs(F.unix_micros("neighbour.__time") - t)
    near = rows.withColumn("gap_us", F.when(gap <= reach, gap))
    return near.withColumn("neighbour", F.when(F.col("gap_us").isNotNull(), F.col("neighbour"))).drop(_BUCKET, "__at")


def harsh_changes(
    readings: DataFrame, min_change: int = 10, within: str = "2 seconds", bucket: str = "10 minutes"
) -> DataFrame:
    """Readings whose speed differs by ``min_change`` or more from the one just before."""
    change = F.col("speed") - F.col("neighbour.speed")
    return (
        with_neighbour(readings, -1, within, ["speed"], bucket)
        .where((F.col("gap_us") > 0) & (F.abs(change) >= min_change))
        .select(
            "event_id",
            "car_id",
            "event_time",
            F.col("neighbour.speed").alias("previous_speed"),
            "speed",
            change.alias("speed_change"),
        )
    )


def daily_usage(readings: DataFrame, max_gap: str = "10 seconds", bucket: str = "10 minutes") -> DataFrame:
    """Distance, driving time and idling time per car and UTC day.

    A reading holds until the car's next one, or for no time when that comes
    more than ``max_gap`` later. Times are summed as whole microseconds, so the
    result does not depend on the order of addition.
    """
    held = F.coalesce("gap_us", F.lit(0).cast("long"))

    def seconds(condition):
        return F.sum(F.when(condition, held).otherwise(0)) / 1e6

    return (
        with_neighbour(readings, 1, max_gap, [], bucket)
        .groupBy("car_id", utc.utc_date(F.col("event_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            (F.sum(F.col("speed") * held) / 3.6e9).alias("distance_km"),
            seconds(F.col("speed") > 0).alias("driving_s"),
            seconds((F.col("speed") == 0) & (F.col("rpm") > 0)).alias("idle_s"),
        )
    )
