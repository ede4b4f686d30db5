"""Columnar history tables: enriched readings by date, and alert backfills by range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetscope import schemas
from fleetscope.functions import codec, utc
from fleetscope.operators import alerts as A
from fleetscope.operators import enrich as E
from fleetscope.operators import quality as Q
from fleetscope.plans import sql
from fleetscope.plans.quality import VALIDATED_CTE
from fleetscope.plans.readings import enriched
from fleetscope.session import run_folder
from fleetscope.sources import tables

HISTORY_COLUMNS = [*schemas.ENRICHED_COLUMNS, "event_date"]


def with_event_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_date", utc.utc_date(F.col("event_time")))


def write_dated(rows: DataFrame, table: str) -> None:
    """Write rows partitioned by event_date, replacing only the dates they cover.

    Dynamic partition overwrite: dates not present in ``rows`` keep their
    files, so a re-run over the same input leaves the same table. Rows with
    a null date go to Spark's default partition and read back as null.
    """
    (
        rows.select(*HISTORY_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(table)
    )


def read_dated(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*HISTORY_COLUMNS)


def enriched_history_partitioned(spark: SparkSession, folder: str, runs: int = 1) -> DataFrame:
    """Enriched readings kept as a Parquet table partitioned by event date.

    With ``runs`` above one the job runs again over the same topic; a re-run
    replaces the dates it covers instead of adding rows.
    """
    table = f"{run_folder(spark, 'enriched_history')}/enriched"
    for _ in range(runs):
        write_dated(with_event_date(enriched(spark, folder)), table)
    return read_dated(spark, table)


def backfill_alerts(spark: SparkSession, alerts: DataFrame, table: str, start: str, end: str, staging: str) -> DataFrame:
    """Replace the alerts with start <= event_time < end in a date-partitioned table.

    Only the dates the range touches are rewritten: their rows outside the
    range are kept, their rows inside it are replaced by ``alerts`` in the
    range. The new content is staged first (a table cannot be overwritten
    while it is being read), then each touched date's folder is replaced,
    even when it ends up empty. Running it twice gives the same table.
    """
    lo, hi = _utc_timestamp(start), _utc_timestamp(end)
    in_range = (F.col("event_time") >= F.lit(lo)) & (F.col("event_time") < F.lit(hi))
    days = _touched_days(lo, hi)
    touched = F.col("event_date").isin(days)
    fresh = with_event_date(alerts.where(in_range))
    try:
        kept = read_dated(spark, table).where(touched & ~F.coalesce(in_range, F.lit(False)))
        new_days = fresh.unionByName(kept)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        new_days = fresh
    new_days = new_days.select(*HISTORY_COLUMNS)
    new_days.write.mode("overwrite").partitionBy("event_date").parquet(staging)
    staged = spark.read.schema(new_days.schema).parquet(staging)
    for day in days:
        rows = staged.where(F.col("event_date") == F.lit(day)).select(*schemas.ENRICHED_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{table}/event_date={day.isoformat()}")
    return read_dated(spark, table).where(in_range)


def _touched_days(lo: dt.datetime, hi: dt.datetime) -> list[dt.date]:
    """UTC dates holding some instant of [lo, hi)."""
    last = (hi - dt.timedelta(microseconds=1)).date()
    return [lo.date() + dt.timedelta(days=i) for i in range((last - lo.date()).days + 1)]


def _utc_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def alerts_backfill_range(
    spark: SparkSession,
    folder: str,
    start: str = "2026-03-10 06:00:00",
    end: str = "2026-03-12 18:00:00",
    runs: int = 1,
) -> DataFrame:
    """Recompute the alerts of one event-time range and replace just that range.

    The alerts table is first filled by a full run, then the range is
    backfilled ``runs`` times (a repeated backfill changes nothing).
    """
    run = run_folder(spark, "alerts_backfill")
    table = f"{run}/alerts"
    alerts = A.alerts(enriched(spark, folder))
    write_dated(with_event_date(alerts), table)
    for i in range(runs - 1):
        backfill_alerts(spark, alerts, table, start, end, f"{run}/staging-{i}")
    result = backfill_alerts(spark, alerts, table, start, end, f"{run}/staging-{runs - 1}")
    return result.select(*schemas.ENRICHED_COLUMNS)


ENRICHED_HISTORY_PARTITIONED_SQL = (
    "WITH " + sql.ENRICHED_CTE[1:] + f" SELECT {sql.ENRICHED_SELECT}, CAST(event_time AS DATE) AS event_date FROM enriched"
)

ALERTS_BACKFILL_RANGE_SQL = (
    "WITH " + sql.ENRICHED_CTE[1:] + f" SELECT {sql.ENRICHED_SELECT} FROM enriched "
    "WHERE (speed > 120 OR expected_gear <> gear OR rpm > 6000) "
    "AND event_time >= TIMESTAMP '2026-03-10 06:00:00' AND event_time < TIMESTAMP '2026-03-12 18:00:00'"
)


def alerts_between(history: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Alerts of a dated history table from ``first`` to ``last``, both included.

    The dates prune the table's folders. Without them every row counts, those
    without an event date included.
    """
    if first is not None:
        history = history.where(F.col("event_date") >= F.lit(first))
    if last is not None:
        history = history.where(F.col("event_date") <= F.lit(last))
    return A.alerts(history)


def alerts_history_query(
    spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Alerts read from the dated history table, so that batch reports need not replay the topic."""
    return alerts_between(enriched_history_partitioned(spark, folder), first, last)


ALERTS_HISTORY_QUERY_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT {sql.ENRICHED_SELECT}, CAST(event_time AS DATE) AS event_date
FROM enriched WHERE speed > 120 OR expected_gear <> gear OR rpm > 6000"""


def load_clean_history(messages: DataFrame, dims: tables.Dimensions, history: str, quarantine: str) -> DataFrame:
    """Load a readings topic into a clean enriched history, and account for every message.

    ``history`` gets the enriched readings by event date, each event id once.
    ``quarantine`` gets all other messages by date of arrival, with their raw text,
    outcome and reason. Each run replaces the dates it covers, so a second run over
    the same messages leaves both tables as they are. The messages per outcome are
    printed. Returns one row per message with its outcome.
    """
    told = Q.with_outcome(messages, dims).withColumn("raw", codec.as_text(F.col("value"))).drop("value")
    # Both tables and the report come from one pass over the topic.
    told = told.withColumn("raw", F.when(F.col("outcome") != "loaded", F.col("raw"))).checkpoint()
    loaded = told.where("outcome = 'loaded'")
    write_dated(with_event_date(E.enrich(loaded.select(*schemas.READING_COLUMNS), dims)), history)
    aside = told.where("outcome <> 'loaded'").withColumn("arrival_date", utc.utc_date(F.col("kafka_time")))
    columns = ["kafka_partition", "kafka_offset", "kafka_time", "event_id", "outcome", "reason", "raw", "arrival_date"]
    (
        aside.select(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_date")
        .parquet(quarantine)
    )
    for row in told.groupBy("outcome").count().orderBy("outcome").collect():
        print(f"history load: {row['count']} messages {row['outcome']}")
    event_date = F.when(F.col("outcome") == "loaded", utc.utc_date(F.col("event_time")))
    return told.select(
        "kafka_partition", "kafka_offset", "event_id", "outcome", "reason", event_date.alias("event_date")
    )


def clean_history_load(spark: SparkSession, folder: str, runs: int = 1) -> DataFrame:
    """What became of every message of the readings topic when it was loaded into a clean history."""
    run = run_folder(spark, "clean_history")
    dims = tables.read_dimensions(spark, folder)
    for _ in range(runs):
        outcomes = load_clean_history(
            tables.read_messages(spark, folder), dims, f"{run}/history", f"{run}/quarantine"
        )
    return outcomes


CLEAN_HISTORY_LOAD_SQL = f"""WITH {VALIDATED_CTE}, numbered AS (
  SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (
              PARTITION BY event_id, reason IS NULL ORDER BY kafka_time, kafka_partition, kafka_offset) END AS copy
  FROM validated
), told AS (
  SELECT v.*, CASE WHEN c.car_id IS NULL THEN 'no_car' WHEN m.model_id IS NULL THEN 'unknown_model'
                   WHEN k.color_id IS NULL THEN 'no_color' END AS problem
  FROM numbered v LEFT JOIN cars c ON v.car_id = c.car_id LEFT JOIN car_models m ON c.model_id = m.model_id
  LEFT JOIN car_colors k ON c.color_id = k.color_id
), o AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN copy > 1 THEN 'repeat'
                 WHEN problem IS NOT NULL THEN 'unmatched' ELSE 'loaded' END AS outcome
  FROM told
)
SELECT kafka_partition, kafka_offset, event_id, outcome,
       CASE outcome WHEN 'rejected' THEN reason WHEN 'unmatched' THEN problem END AS reason,
       CASE WHEN outcome = 'loaded' THEN CAST(event_time AS DATE) END AS event_date
FROM o"""
