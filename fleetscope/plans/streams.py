"""Streaming jobs run to the end of the retained messages, then read back.

Each function starts a checkpointed streaming query over the tables of a
data folder with an available-now trigger, waits for it to finish, and
returns what its sink holds as a table. Outputs and checkpoints go to a new
folder under ``spark.checkpoint.dir`` for each run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fleetscope import schemas
from fleetscope.functions import codec, rules, utc
from fleetscope.operators import alerts as A
from fleetscope.operators import enrich as E
from fleetscope.operators import metrics as M
from fleetscope.plans import sql
from fleetscope.plans.readings import decoded, enriched
from fleetscope.session import run_folder
from fleetscope.sources import tables
from fleetscope.sources.topics import Start, Topic, read_batch, read_stream, run_to_end, stream_writer, write_batch
from fleetscope.streaming import jobs, state
from fleetscope.streaming.silence import CHANGES, silence_job

_POSITION = ("kafka_partition", "kafka_offset", "kafka_time")


def _readings_topic(folder: str) -> Topic:
    return Topic.records(tables.table_path(folder, "sensor_messages"))


def _decoded_topic(spark: SparkSession, topic: Topic, long_driver_id: bool = True) -> DataFrame:
    lines = read_batch(spark, topic)
    return E.decode_enriched(lines, long_driver_id=long_driver_id).select(*schemas.ENRICHED_COLUMNS)


def _state_partitions(spark: SparkSession) -> int | None:
    """One state partition per core of the session (None keeps the session setting)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        # Sessions without a local context (Spark Connect) keep their own setting.
        return None


def _changelog(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], like.schema).withColumn("batch_id", F.lit(0))


def run_enrichment(
    spark: SparkSession,
    folder: str,
    run: str,
    starting: Start = "earliest",
    source: Topic | None = None,
) -> Topic:
    """Run the enrichment stream over a folder's readings topic; return the enriched topic."""
    sink = Topic.lines(f"{run}/enriched")
    dims = tables.read_dimensions(spark, folder)
    writer = jobs.enrichment_job(spark, source or _readings_topic(folder), sink, dims, f"{run}/enrich", starting)
    run_to_end(writer)
    return sink


def stream_enrichment(spark: SparkSession, folder: str, starting: str = "earliest") -> DataFrame:
    """The enriched topic written by the enrichment stream, decoded."""
    run = run_folder(spark, "stream_enrichment")
    return _decoded_topic(spark, run_enrichment(spark, folder, run, starting))


def stream_alerts(
    spark: SparkSession, folder: str, speed_limit: int = rules.SPEED_LIMIT, rpm_limit: int = rules.RPM_LIMIT
) -> DataFrame:
    """The alert topic written by the alert stream over the old enriched topic, decoded."""
    run = run_folder(spark, "stream_alerts")
    source = Topic.parquet_lines(tables.table_path(folder, "enriched_messages"))
    sink = Topic.lines(f"{run}/alerts")
    run_to_end(jobs.alert_job(spark, source, sink, f"{run}/alert", speed_limit, rpm_limit))
    lines = read_batch(spark, sink)
    return E.decode_enriched(lines).select(*[f.name for f in schemas.ENRICHED_WIRE.fields])


def end_to_end_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment and alert streams chained through an enriched topic; the alert topic decoded."""
    run = run_folder(spark, "end_to_end_alerts")
    enriched_topic = run_enrichment(spark, folder, run)
    alert_topic = Topic.lines(f"{run}/alerts")
    run_to_end(jobs.alert_job(spark, enriched_topic, alert_topic, f"{run}/alert"))
    return _decoded_topic(spark, alert_topic)


def live_alert_feed(
    spark: SparkSession, folder: str, starting: Start = "earliest", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every alert of the readings topic from ``starting`` on, printed as it happens, with its broken rules."""
    run = run_folder(spark, "live_alert_feed")
    dims = tables.read_dimensions(spark, folder)
    writer = jobs.alert_feed_job(
        spark, _readings_topic(folder), dims, f"{run}/alerts", run, starting, max_files_per_trigger
    )
    run_to_end(writer)
    fields = [f for f in schemas.TOPIC_RECORD.fields if f.name in ("kafka_partition", "kafka_offset")]
    shape = T.StructType([*fields, *schemas.ENRICHED.fields, T.StructField("rules", T.ArrayType(T.StringType()))])
    return _changelog(spark, f"{run}/alerts", spark.createDataFrame([], shape)).drop("batch_id")


def topic_stream_source(spark: SparkSession, folder: str, starting: str = "earliest") -> DataFrame:
    """Each message of the readings topic as text with its position, via a stream."""
    run = run_folder(spark, "topic_stream_source")
    records = read_stream(spark, _readings_topic(folder), f"{run}/source", starting)
    out = records.select(*_POSITION, codec.as_text(F.col("value")).alias("value"))
    writer = (
        out.writeStream.format("parquet")
        .option("path", f"{run}/messages")
        .option("checkpointLocation", f"{run}/query")
    )
    run_to_end(writer)
    return spark.read.schema(out.schema).parquet(f"{run}/messages")


def _with_decoded(spark: SparkSession, topic: Topic) -> DataFrame:
    return E.decode_readings(read_batch(spark, topic), keep=("value",))


def topic_batch_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings published once as keyless JSON messages, then read back."""
    run = run_folder(spark, "topic_batch_publish")
    topic = Topic.lines(f"{run}/readings")
    readings = decoded(spark, folder)
    write_batch(readings.select(codec.json_value(*schemas.READING_COLUMNS).alias("value")), topic)
    return _with_decoded(spark, topic)


def topic_stream_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings streamed into a topic with a checkpoint, then read back."""
    run = run_folder(spark, "topic_stream_sink")
    topic = Topic.lines(f"{run}/readings")
    records = read_stream(spark, _readings_topic(folder), f"{run}/source")
    values = E.decode_readings(records).select(codec.json_value(*schemas.READING_COLUMNS).alias("value"))
    run_to_end(stream_writer(values, topic, f"{run}/query"))
    return _with_decoded(spark, topic)


def stream_start_offsets(spark: SparkSession, folder: str, offsets: Mapping[int, int] | None = None) -> DataFrame:
    """Replay the readings topic from given offsets per partition and decode what follows."""
    run = run_folder(spark, "stream_start_offsets")
    records = read_stream(spark, _readings_topic(folder), f"{run}/source", dict(offsets or {}))
    decoded = E.decode_readings(records, keep=("kafka_partition", "kafka_offset"))
    writer = decoded.writeStream.format("parquet").option("path", f"{run}/out").option(
        "checkpointLocation", f"{run}/query"
    )
    run_to_end(writer)
    return spark.read.schema(decoded.schema).parquet(f"{run}/out")


def stream_dedup_readings(spark: SparkSession, folder: str, keep_ids_for: str | None = None) -> DataFrame:
    """One reading per event id, with the ids seen so far kept in checkpointed state.

    By default no id is ever forgotten, so a copy arriving any time later is
    still dropped and the state holds every id (RocksDB keeps it on disk).
    ``keep_ids_for`` (e.g. "7 days") bounds the state instead: ids are
    remembered for that long in arrival time, and older state is freed.
    """
    run = run_folder(spark, "stream_dedup_readings")
    records = read_stream(spark, _readings_topic(folder), f"{run}/source")
    readings = E.decode_readings(records, keep=("kafka_time",)).where(F.col("event_id").isNotNull())
    if keep_ids_for:
        unique = readings.withWatermark("kafka_time", keep_ids_for).dropDuplicatesWithinWatermark(["event_id"])
    else:
        unique = readings.dropDuplicates(["event_id"])
    unique = unique.drop("kafka_time")
    writer = unique.writeStream.format("parquet").option("path", f"{run}/out").option(
        "checkpointLocation", f"{run}/query"
    )
    run_to_end(writer, state_partitions=_state_partitions(spark))
    return spark.read.schema(unique.schema).parquet(f"{run}/out")


def _alert_records(spark: SparkSession, folder: str, run: str, keep: tuple[str, ...] = ()) -> DataFrame:
    records = read_stream(spark, _readings_topic(folder), f"{run}/source")
    profiles = jobs.registry_profiles(tables.read_dimensions(spark, folder))
    return jobs.alert_stream(records, profiles, keep=keep)


def stream_alert_totals(spark: SparkSession, folder: str, by: Sequence[str] = M.DEFAULT_GROUPS) -> DataFrame:
    """Running alert totals per group from the readings stream; changed groups per batch."""
    run = run_folder(spark, "stream_alert_totals")
    totals = jobs.alert_totals_stream(_alert_records(spark, folder, run), by)
    writer = jobs.changelog_writer(totals, f"{run}/changes", f"{run}/query", "update")
    run_to_end(writer, state_partitions=_state_partitions(spark))
    return jobs.latest_per_key(_changelog(spark, f"{run}/changes", totals), list(by))


def stream_alert_windows(
    spark: SparkSession, folder: str, size: str = "1 hour", by: Sequence[str] = M.DEFAULT_GROUPS
) -> DataFrame:
    """Windowed alert metrics from the readings stream; no alert is dropped as late."""
    run = run_folder(spark, "stream_alert_windows")
    windows = jobs.alert_windows_stream(_alert_records(spark, folder, run), size, by)
    writer = jobs.changelog_writer(windows, f"{run}/changes", f"{run}/query", "update")
    run_to_end(writer, state_partitions=_state_partitions(spark))
    return jobs.latest_per_key(_changelog(spark, f"{run}/changes", windows), ["window_start", *by])


def alert_monitoring_stream(spark: SparkSession, folder: str, num_rows: int | None = None) -> DataFrame:
    """Hourly alert metrics per brand on the alert topic, printed in full each micro-batch.

    The enrichment and alert streams run first and write their topics; the
    monitoring stream reads the alert topic. The table has one row per hour
    and brand that alerted, so it grows with the time covered, not with the
    readings. ``num_rows`` caps what is printed (the whole table by
    default); the stored table is always whole. Returns the last table.
    """
    run = run_folder(spark, "alert_monitoring_stream")
    alert_topic = Topic.lines(f"{run}/alerts")
    run_to_end(jobs.alert_job(spark, run_enrichment(spark, folder, run), alert_topic, f"{run}/alert"))
    windows = jobs.topic_alert_windows(spark, alert_topic, f"{run}/monitor", "1 hour", ["brand_name"])

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-------- alert monitoring, batch {batch_id} --------")
        rows = num_rows if num_rows is not None else max(1, batch.count())
        batch.orderBy("window_start", "brand_name").show(rows, truncate=False)

    writer = jobs.changelog_writer(windows, f"{run}/tables", f"{run}/monitor/query", "complete", on_batch=show)
    run_to_end(writer, state_partitions=_state_partitions(spark))
    return jobs.last_batch(_changelog(spark, f"{run}/tables", windows))


def console_sink(spark: SparkSession, folder: str, output_mode: str = "update", num_rows: int = jobs.ALL_ROWS) -> DataFrame:
    """Print alerts (append mode) or alert totals (update, complete) to the console.

    Returns the same rows computed as a batch, for checking what was shown.
    """
    run = run_folder(spark, "console_sink")
    alerts = _alert_records(spark, folder, run)
    shown = alerts if output_mode == "append" else jobs.alert_totals_stream(alerts)
    writer = (
        shown.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", str(num_rows))
        .option("truncate", "false")
        .option("checkpointLocation", f"{run}/query")
    )
    run_to_end(writer, state_partitions=_state_partitions(spark))
    batch_alerts = A.alerts(enriched(spark, folder))
    return batch_alerts if output_mode == "append" else M.alert_totals(batch_alerts)


def windows_with_lateness(
    spark: SparkSession,
    folder: str,
    size: str = "1 hour",
    lateness: str = "10 minutes",
    by: Sequence[str] = M.DEFAULT_GROUPS,
    max_clock_ahead: str | None = "1 minute",
) -> tuple[DataFrame, DataFrame]:
    """Windows that close after a lateness bound, and the alerts kept out of them.

    The watermark follows the greatest event time seen, so one reading from a
    device clock set years ahead would close every real window at once.
    Alerts stamped more than ``max_clock_ahead`` after they reached the topic
    therefore go to a second output, with the reason ``clock_ahead`` (``None``
    counts them in their windows).
    """
    run = run_folder(spark, "stream_windows_with_lateness")
    alerts = _alert_records(spark, folder, run, keep=("kafka_time",))
    ahead = F.lit(False)
    if max_clock_ahead:
        by_clock = F.unix_micros("event_time") - F.unix_micros("kafka_time")
        ahead = F.coalesce(by_clock > utc.interval_micros(max_clock_ahead), ahead)
    windows = jobs.alert_windows_stream(alerts.where(~ahead).drop("kafka_time"), size, by, lateness)
    writer = (
        windows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/query")
    )
    run_to_end(writer, state_partitions=_state_partitions(spark))
    # Run second, so that it sees every message that the windows have seen.
    set_aside = alerts.where(ahead).withColumn("reason", F.lit("clock_ahead"))
    writer = (
        set_aside.writeStream.format("parquet")
        .option("path", f"{run}/set_aside")
        .option("checkpointLocation", f"{run}/set_aside_query")
    )
    run_to_end(writer)
    return (
        spark.read.schema(windows.schema).parquet(f"{run}/out"),
        spark.read.schema(set_aside.schema).parquet(f"{run}/set_aside"),
    )


def stream_windows_with_lateness(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Windows that close after a lateness bound, are emitted once and drop later alerts.

    Takes the options of ``windows_with_lateness``. Alerts of clocks that run
    ahead are written beside the windows, to the run's ``set_aside`` folder.
    """
    return windows_with_lateness(spark, folder, **options)[0]


def stream_trip_sessions(spark: SparkSession, folder: str, gap: str = "5 minutes") -> DataFrame:
    """Trips computed on the readings stream with session windows; the final table."""
    run = run_folder(spark, "stream_trip_sessions")
    records = read_stream(spark, _readings_topic(folder), f"{run}/source")
    profiles = jobs.registry_profiles(tables.read_dimensions(spark, folder))
    flagged = A.rule_flags(jobs.enrich_stream(records, profiles))
    trips = jobs.trip_sessions_stream(flagged, gap)
    writer = jobs.changelog_writer(trips, f"{run}/tables", f"{run}/query", "complete")
    run_to_end(writer, state_partitions=_state_partitions(spark))
    return jobs.last_batch(_changelog(spark, f"{run}/tables", trips))


def car_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Each car's latest reading, merged into a keyed table micro-batch by micro-batch."""
    run = run_folder(spark, "car_state_upsert")
    table = f"{run}/car_state"
    records = read_stream(spark, _readings_topic(folder), f"{run}/source")
    decoded = E.decode_readings(records, keep=_POSITION)
    writer = decoded.writeStream.option("checkpointLocation", f"{run}/query").foreachBatch(
        lambda batch, batch_id: state.merge_batch(batch, batch_id, table)
    )
    run_to_end(writer)
    current = state.read_state(spark, table)
    if current is None:
        empty = "car_id int, last_event_time timestamp, last_speed int, last_rpm int, last_gear int, n_readings bigint"
        return spark.createDataFrame([], empty)
    return state.current_view(current)


def car_silence_watch(
    spark: SparkSession, folder: str, silence: str = "24 hours", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Cars that sent nothing for longer than ``silence``, and when they came back."""
    run = run_folder(spark, "car_silence_watch")
    run_to_end(silence_job(spark, _readings_topic(folder), run, silence, "earliest", max_files_per_trigger))
    return _changelog(spark, f"{run}/changes", spark.createDataFrame([], CHANGES)).drop("batch_id")


# Reference SQL: each stream, run to the end, equals these batch results.
STREAM_ENRICHMENT_SQL = f"WITH {sql.ENRICHED_CTE} SELECT {sql.ENRICHED_SELECT} FROM enriched"

END_TO_END_ALERTS_SQL = (
    f"WITH {sql.ENRICHED_CTE} SELECT {sql.ENRICHED_SELECT} FROM enriched "
    "WHERE speed > 120 OR expected_gear <> gear OR rpm > 6000"
)

LIVE_ALERT_FEED_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT kafka_partition, kafka_offset, {sql.ENRICHED_SELECT},
       list_filter([CASE WHEN speed > 120 THEN 'speeding' END, CASE WHEN expected_gear <> gear THEN 'wrong_gear' END,
                    CASE WHEN rpm > 6000 THEN 'high_rpm' END], lambda r: r IS NOT NULL) AS rules
FROM enriched WHERE speed > 120 OR expected_gear <> gear OR rpm > 6000"""

STREAM_ALERTS_SQL = f"""WITH {sql.ENRICHED_LINES_CTE}
SELECT {sql.ENRICHED_SELECT} FROM enriched_lines WHERE speed > 120 OR expected_gear <> gear OR rpm > 6000"""

STREAM_START_OFFSETS_SQL = (
    f"WITH {sql.DECODED_CTE} SELECT kafka_partition, kafka_offset, event_id, event_time, car_id, speed, rpm, gear "
    "FROM decoded"
)

_METRICS = """count(*) AS n_alerts,
       count(*) FILTER (WHERE speed > 120) AS n_speeding,
       count(*) FILTER (WHERE expected_gear <> gear) AS n_wrong_gear,
       count(*) FILTER (WHERE rpm > 6000) AS n_high_rpm,
       max(speed) AS max_speed, max(rpm) AS max_rpm, max(gear) AS max_gear"""

STREAM_ALERT_TOTALS_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT brand_name, color_name, {_METRICS}
FROM enriched WHERE speed > 120 OR expected_gear <> gear OR rpm > 6000 GROUP BY brand_name, color_name"""

_HOURLY = f"""{sql.ENRICHED_CTE}, w AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start FROM enriched
  WHERE (speed > 120 OR expected_gear <> gear OR rpm > 6000) AND event_time IS NOT NULL
)"""

STREAM_ALERT_WINDOWS_SQL = f"""WITH {_HOURLY}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, brand_name, color_name, {_METRICS}
FROM w GROUP BY window_start, brand_name, color_name"""

ALERT_MONITORING_STREAM_SQL = f"""WITH {_HOURLY}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, brand_name, {_METRICS}
FROM w GROUP BY window_start, brand_name"""

CAR_STATE_UPSERT_SQL = f"""WITH {sql.DECODED_CTE}
SELECT car_id, event_time AS last_event_time, speed AS last_speed, rpm AS last_rpm, gear AS last_gear, n_readings
FROM (
  SELECT *, count(*) OVER (PARTITION BY car_id) AS n_readings
  FROM decoded WHERE car_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY car_id
          ORDER BY event_time DESC, kafka_time DESC, kafka_partition DESC, kafka_offset DESC) = 1
)"""

STREAM_TRIP_SESSIONS_SQL = f"""WITH {sql.FLAGGED_CTE}, l AS (
  SELECT *, lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time) AS prev
  FROM flagged WHERE event_time IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY car_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS trip
  FROM l
)
SELECT car_id, min(event_time) AS trip_start, max(event_time) AS trip_end, count(*) AS n_readings,
       max(speed) AS max_speed, count(*) FILTER (WHERE is_alert) AS n_alerts
FROM s GROUP BY car_id, trip"""

CAR_SILENCE_WATCH_SQL = f"""WITH {sql.DECODED_CTE}, s AS (
  SELECT car_id, kafka_time AS last_seen, lead(kafka_time) OVER (PARTITION BY car_id ORDER BY kafka_time) AS next_seen,
         max(kafka_time) OVER () AS now
  FROM (SELECT car_id, kafka_time FROM decoded)
), gaps AS (
  SELECT * FROM s
  WHERE car_id IS NOT NULL AND last_seen + INTERVAL 24 HOUR < coalesce(next_seen, now)
)
SELECT car_id, 'silent' AS change, last_seen + INTERVAL 24 HOUR AS changed_at, last_seen FROM gaps
UNION ALL
SELECT car_id, 'returned', next_seen, last_seen FROM gaps WHERE next_seen IS NOT NULL"""
