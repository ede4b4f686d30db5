"""Checkpointed streaming jobs: enrichment, alert detection and live metrics.

Each job returns a configured ``DataStreamWriter``; the caller picks the
trigger (``run_to_end`` for a bounded run, ``.start()`` for a service).
The transforms are the batch operators, unchanged: a stream and a table
give the same rows.

Enrichment is a stateless stream-static join. The registry profile (cars
with model and color names) is read once with declared schemas and kept
persisted, so a long-running job does not re-read the registry for every
micro-batch. Replace the registry folder and restart the job to pick up a
new snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetscope import schemas
from fleetscope.functions import codec, rules
from fleetscope.operators import alerts as A
from fleetscope.operators import enrich as E
from fleetscope.operators import metrics as M
from fleetscope.operators.joins import BROADCAST_MAX_ROWS, lookup_join
from fleetscope.session import work_root
from fleetscope.sources.tables import Dimensions
from fleetscope.sources.topics import Start, Topic, read_stream, stream_writer

#: The console's row limit when every row is to be shown.
ALL_ROWS = 2**31 - 1


def registry_profiles(dims: Dimensions, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The car profiles a stream joins against, written once for all its batches.

    They go to the checkpoint folder and not to the session's cache, which
    later queries over a changed registry would silently reuse.

    A registry too large to broadcast is kept hash-partitioned by car_id
    with the session's shuffle-partition count, so each micro-batch shuffles
    only its readings to meet it, never the registry again.
    """
    profiles = E.car_profiles(dims)
    if dims.sizes()["profiles_bound"] > broadcast_max_rows:
        partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        profiles = profiles.repartition(partitions, F.col("car_id"))
    work_root(profiles.sparkSession)
    return profiles.checkpoint()


def report_integrity(dims: Dimensions) -> None:
    """Print how many registered cars cannot be resolved, by problem, before a run.

    Readings of those cars would vanish at the enrichment's inner joins.
    """
    from fleetscope.operators.fleet import integrity_problems

    problems = integrity_problems(dims).groupBy("problem").count().collect()
    if not problems:
        print("registry check: every car resolves to a model and a color")
    for row in sorted(problems, key=lambda r: r["problem"]):
        print(f"registry check: {row['count']} cars with {row['problem']}")


def enrich_stream(records: DataFrame, profiles: DataFrame, keep: tuple[str, ...] = (), **join_options) -> DataFrame:
    """Decoded, enriched readings of a stream of topic records.

    A stream cannot run the hot-key counting pass over its own input, so hot
    cars are split only when ``join_options`` carries ``known_hot_keys``.
    """
    readings = E.with_expected_gear(E.decode_readings(records, keep=keep))
    joined = lookup_join(readings, profiles, "car_id", split_hot_keys=False, **join_options)
    return joined.select(*schemas.ENRICHED_COLUMNS, *keep)


def enrichment_job(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    dims: Dimensions,
    checkpoint: str,
    starting: Start = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    known_hot_keys: DataFrame | None = None,
) -> DataStreamWriter:
    """Readings topic to enriched topic, one JSON message per enriched reading.

    The registry is checked against its lookups first, and the problems are
    reported before the stream starts. ``known_hot_keys`` (car_id, n), for
    example from ``chatty_cars_approx``, spreads those cars over several
    tasks when the registry is too large to broadcast.
    """
    report_integrity(dims)
    records = read_stream(spark, source, checkpoint, starting, max_files_per_trigger, max_offsets_per_trigger)
    options = {"known_hot_keys": known_hot_keys} if known_hot_keys is not None else {}
    enriched = enrich_stream(records, registry_profiles(dims), **options)
    values = enriched.select(codec.json_value(*schemas.ENRICHED_COLUMNS).alias("value"))
    return stream_writer(values, sink, f"{checkpoint}/query")


def alert_job(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    checkpoint: str,
    speed_limit: int = rules.SPEED_LIMIT,
    rpm_limit: int = rules.RPM_LIMIT,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    starting: Start = "earliest",
) -> DataStreamWriter:
    """Enriched topic to alert topic: readings that break a driving rule.

    expected_gear is accepted as 4 or 4.0, so the wrong-gear rule works on
    lines from old writers too.
    """
    lines = read_stream(spark, source, checkpoint, starting, max_files_per_trigger, max_offsets_per_trigger)
    decoded = E.decode_enriched(lines, long_driver_id=True)
    alerts = A.alerts(decoded, speed_limit, rpm_limit)
    values = alerts.select(codec.json_value(*schemas.ENRICHED_COLUMNS).alias("value"))
    return stream_writer(values, sink, f"{checkpoint}/query")


def alert_stream(records: DataFrame, profiles: DataFrame, keep: tuple[str, ...] = (), **limits) -> DataFrame:
    """Alerts straight from a stream of topic records (enrichment and filter in one query)."""
    return A.alerts(enrich_stream(records, profiles, keep), **limits)


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a micro-batch; the driver holds one partition at a time."""
    for row in batch.toLocalIterator():
        print(" ".join(f"{name}={value}" for name, value in row.asDict().items()))


def alert_feed_job(
    spark: SparkSession,
    source: Topic,
    dims: Dimensions,
    output: str,
    checkpoint: str,
    starting: Start = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Readings topic to the console: every alert as it happens, with the rules it breaks.

    The alerts are also kept under ``output``, a folder for each micro-batch. A
    batch repeated after a failure is printed again, but kept once.
    """
    records = read_stream(spark, source, checkpoint, starting, max_files_per_trigger, max_offsets_per_trigger)
    position = ("kafka_partition", "kafka_offset")
    alerts = alert_stream(records, registry_profiles(dims), keep=position)
    feed = alerts.select(*position, *schemas.ENRICHED_COLUMNS, rules.broken_rules().alias("rules"))
    return changelog_writer(feed, output, f"{checkpoint}/query", "append", on_batch=print_rows)


def changelog_writer(
    result: DataFrame, path: str, checkpoint: str, output_mode: str, on_batch: Callable | None = None
) -> DataStreamWriter:
    """Write each micro-batch's rows to ``path/batch_id=N``, replacing that folder.

    A replayed batch overwrites its own folder, so the changelog holds each
    committed batch once. In update mode the rows are the groups the batch
    changed; in complete mode, the whole result table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if on_batch is None:
            batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            return
        # Two consumers: keep the batch so it is computed once.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)


def latest_per_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last emitted row per key of an update-mode changelog (the current table)."""
    columns = [c for c in changelog.columns if c != "batch_id"]
    values = [c for c in columns if c not in keys]
    last = F.max_by(F.struct(*values), F.col("batch_id")).alias("last")
    picked = {c: F.col(f"last.{c}").alias(c) for c in values}
    return changelog.groupBy(*keys).agg(last).select(*[picked.get(c, F.col(c)) for c in columns])


def last_batch(changelog: DataFrame) -> DataFrame:
    """The rows of the newest batch of a complete-mode changelog."""
    newest = changelog.agg(F.max("batch_id")).scalar()
    return changelog.where(F.col("batch_id") == newest).drop("batch_id")


def alert_totals_stream(alerts: DataFrame, by: Sequence[str] = M.DEFAULT_GROUPS) -> DataFrame:
    """Running totals per group; state lives in the checkpoint."""
    return M.alert_totals(alerts, by)


def alert_windows_stream(
    alerts: DataFrame, size: str = "1 hour", by: Sequence[str] = M.DEFAULT_GROUPS, lateness: str | None = None
) -> DataFrame:
    """Windowed alert metrics on a stream; with ``lateness`` windows close and state is freed."""
    return M.alert_windows(alerts, size, None, by, lateness)


def trip_sessions_stream(flagged: DataFrame, gap: str = "5 minutes", lateness: str | None = None) -> DataFrame:
    """Trips on a stream: Spark session windows per car, closed after ``gap`` of silence.

    Readings exactly ``gap`` apart stay in one trip, as in the batch job.
    Without ``lateness`` every session stays open (complete mode); with it,
    a watermark closes sessions and frees their state (append mode). Session
    windows keep a car's open sessions in one task; the batch
    ``car_trip_sessions`` is the skew-safe way to recompute history.
    """
    timed = flagged.where(F.col("event_time").isNotNull())
    if lateness:
        timed = timed.withWatermark("event_time", lateness)
    return (
        timed.groupBy("car_id", F.session_window("event_time", gap).alias("session"))
        .agg(
            F.min("event_time").alias("trip_start"),
            F.max("event_time").alias("trip_end"),
            F.count(F.lit(1)).alias("n_readings"),
            F.max("speed").alias("max_speed"),
            F.count_if("is_alert").alias("n_alerts"),
        )
        .drop("session")
    )


def topic_alert_windows(
    spark: SparkSession, alert_topic: Topic, checkpoint: str, size: str = "1 hour", by: Sequence[str] = ("brand_name",)
) -> DataFrame:
    """Windowed alert metrics over the alert topic, as a stream (no alert dropped as late)."""
    lines = read_stream(spark, alert_topic, checkpoint)
    alerts = E.decode_enriched(lines, long_driver_id=True)
    return M.alert_windows(alerts, size, None, by)


def monitoring_job(
    spark: SparkSession,
    alert_topic: Topic,
    checkpoint: str,
    size: str = "1 hour",
    by: Sequence[str] = ("brand_name",),
    num_rows: int = ALL_ROWS,
) -> DataStreamWriter:
    """Live dashboard on the console: alert metrics per event-time window and group.

    Reads the alert topic written by ``alert_job`` and prints the whole
    result table (every row, unless ``num_rows`` is set) after every micro-batch. No alert
    is dropped as late, so the table keeps every window.
    """
    windows = topic_alert_windows(spark, alert_topic, checkpoint, size, by)
    return (
        windows.writeStream.format("console")
        .outputMode("complete")
        .option("numRows", str(num_rows))
        .option("truncate", "false")
        .option("checkpointLocation", f"{checkpoint}/query")
    )
