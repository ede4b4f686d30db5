"""Watching the alert job: rule-breaking readings whose alert never comes.

Two topics are read as one stream. Readings wait until an alert with their event id
is stamped within a bound after them, or until both topics have passed that bound.
What waits is a table that every micro-batch rewrites: readings of the last few
minutes and alerts that may serve readings still to come, never the history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetscope.functions import rules, utc
from fleetscope.operators import enrich as E
from fleetscope.operators.asof import as_of
from fleetscope.operators.joins import lookup_join
from fleetscope.sources.tables import Dimensions
from fleetscope.sources.topics import Topic, read_stream
from fleetscope.streaming.jobs import registry_profiles
from fleetscope.streaming.versions import newest_version, read_version, write_version

REPORT = ["kafka_partition", "kafka_offset", "kafka_time", "event_id", "car_id"]
WAITING = "kind string, kafka_partition int, kafka_offset long, kafka_time timestamp, event_id string, car_id int"


def watched_rows(records: DataFrame, alerts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Both topics in one form. ``kind`` is reading, alert or, for all other readings, passing.

    Passing readings need no alert, but show how far the topic has come.
    """
    readings = E.with_expected_gear(E.decode_readings(records, keep=("kafka_partition", "kafka_offset", "kafka_time")))
    known = profiles.select("car_id").distinct().withColumn("known", F.lit(True))
    readings = lookup_join(readings, known, "car_id", "left", split_hot_keys=False)
    due = F.coalesce(rules.any_rule() & F.col("known") & F.col("event_id").isNotNull(), F.lit(False))
    sent = E.decode_enriched(alerts, keep=("kafka_partition", "kafka_offset", "kafka_time"))
    return readings.select(F.when(due, "reading").otherwise("passing").alias("kind"), *REPORT).unionByName(
        sent.select(F.lit("alert").alias("kind"), *REPORT)
    )


def _unanswered(rows: DataFrame, bound: int) -> DataFrame:
    """Readings without an alert from their arrival to ``bound`` after it, with that time as ``until``."""
    until = F.timestamp_micros(F.unix_micros("kafka_time") + bound)
    readings = rows.where("kind = 'reading'").select(*REPORT, until.alias("until"))
    stamps = rows.where("kind = 'alert'").select("event_id", F.col("kafka_time").alias("until"))
    # The last alert that is in time serves a reading, unless it is older than the reading.
    answered = as_of(readings, stamps, "event_id", "until", [])
    return answered.where(F.coalesce(F.col("record.until") < F.col("kafka_time"), F.lit(True))).drop("record")


def settle(spark: SparkSession, rows: DataFrame | None, version: int, path: str, bound: int) -> None:
    """Bring the waiting table of ``path`` to ``version``, and write what was missed since.

    Without new ``rows`` the alert topic counts as read to its end.
    """
    waiting = read_version(spark, f"{path}/waiting", newest_version(spark, f"{path}/waiting", version))
    every = spark.createDataFrame([], WAITING) if waiting is None else waiting
    every = every if rows is None else every.unionByName(rows.select(*every.columns))
    every = every.persist(StorageLevel.MEMORY_AND_DISK)
    # Both tables are written from these few readings, so that alerts are looked up once.
    unanswered = _unanswered(every, bound).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        alert, at = F.col("kind") == "alert", F.unix_micros("kafka_time")
        newest = every.agg(F.max(F.when(~alert, at)), F.max(F.when(alert, at))).first()
        read, sent = (time or 0 for time in newest)
        missed = F.unix_micros("until") < (read if rows is None else min(read, sent))
        unanswered.where(missed).select(*REPORT).write.mode("overwrite").parquet(f"{path}/missed/version={version}")

        still = unanswered.where(~missed).select(F.lit("reading").alias("kind"), *REPORT)
        later = every.where(alert & (at >= read - bound)).select("kind", *REPORT)
        # The newest time of each topic stays, to tell how far it has come.
        clocks = spark.createDataFrame([*zip(("passing", "alert"), newest)], "kind string, at long")
        clocks = clocks.where("at is not null").select("kind", F.timestamp_micros("at").alias("kafka_time"))
        still = still.unionByName(later).unionByName(clocks, allowMissingColumns=True)
        write_version(still, f"{path}/waiting", version)
    finally:
        unanswered.unpersist()
        every.unpersist()


def missed_alert_job(
    spark: SparkSession,
    readings: Topic,
    alerts: Topic,
    dims: Dimensions,
    path: str,
    bound: str = "10 minutes",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Readings and alert topics to ``path/missed``: readings without an alert within ``bound``.

    A reading is served by any alert with its event id that reaches the alert topic
    from the reading's arrival to ``bound`` after it. Each missed one is reported once,
    when both topics have passed that time; ``path`` also holds the checkpoint. The
    topics may be read at different speeds, but each in the order of its arrivals.
    """
    limits = (max_files_per_trigger, max_offsets_per_trigger)
    records = read_stream(spark, readings, f"{path}/readings", "earliest", *limits)
    sent = read_stream(spark, alerts, f"{path}/alerts", "earliest", *limits)
    rows = watched_rows(records, sent, registry_profiles(dims))
    micros = utc.interval_micros(bound)
    return rows.writeStream.option("checkpointLocation", f"{path}/query").foreachBatch(
        # Even numbers are micro-batches; the odd one after them closes a bounded run.
        lambda batch, batch_id: settle(batch.sparkSession, batch, 2 * batch_id, path, micros)
    )


def close_run(spark: SparkSession, path: str, bound: str = "10 minutes") -> None:
    """Report what a run that has read both topics to their ends still holds as overdue.

    A quiet alert topic would otherwise keep missed readings waiting. The next run
    goes on from here.
    """
    newest = newest_version(spark, f"{path}/waiting")
    if newest is not None and newest % 2 == 0:
        settle(spark, None, newest + 1, path, utc.interval_micros(bound))


def missed_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The readings reported so far."""
    return spark.read.parquet(f"{path}/missed").select(*REPORT)
