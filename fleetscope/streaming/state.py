"""A keyed table of each car's latest reading, merged from every micro-batch.

The table is kept in versions, one per committed micro-batch. Merging batch N
reads the newest complete version below N, combines it with the batch (latest
reading wins, reading counts add up) and writes version N. A batch replayed after
a failure therefore produces the same version again and is never counted twice.

Each merge rewrites the table, which holds one row per car: the cost grows
with the fleet, not with the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.streaming.versions import newest_version, read_version, write_version

# Order that decides which reading is latest: event time, then arrival,
# then topic position.
ORDER = ("event_time", "kafka_time", "kafka_partition", "kafka_offset")
VALUES = ("speed", "rpm", "gear")
STATE_COLUMNS = ["car_id", "last", "n_readings"]


def batch_state(decoded: DataFrame) -> DataFrame:
    """Per car in one batch: the latest reading (as a struct) and the number of readings."""
    return (
        decoded.where(F.col("car_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("car_id")
        .agg(F.max(F.struct(*ORDER, *VALUES)).alias("last"), F.count(F.lit(1)).alias("n_readings"))
    )


def read_state(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of the table (below ``before`` if given)."""
    return read_version(spark, table, newest_version(spark, table, before))


def merge_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch of decoded readings into the keyed table."""
    spark = batch.sparkSession
    incoming = batch_state(batch)
    previous = read_state(spark, table, before=batch_id)
    if previous is None:
        merged = incoming
    else:
        # Both sides hold one row per car, so the join has no hot keys.
        old = previous.select("car_id", F.col("last").alias("old_last"), F.col("n_readings").alias("old_n"))
        merged = incoming.join(old, "car_id", "full_outer").select(
            "car_id",
            F.greatest(F.col("last"), F.col("old_last")).alias("last"),
            (F.coalesce(F.col("n_readings"), F.lit(0)) + F.coalesce(F.col("old_n"), F.lit(0))).alias("n_readings"),
        )
    write_version(merged.select(*STATE_COLUMNS), table, batch_id)


def current_view(state: DataFrame) -> DataFrame:
    """The table as reported: one row per car with its latest reading."""
    return state.select(
        "car_id",
        F.col("last.event_time").alias("last_event_time"),
        F.col("last.speed").alias("last_speed"),
        F.col("last.rpm").alias("last_rpm"),
        F.col("last.gear").alias("last_gear"),
        "n_readings",
    )
