"""Streams equal their batch counterparts, for any micro-batch split and across restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators import alerts as A
from fleetscope.operators import enrich as E
from fleetscope.plans import streams
from fleetscope.plans.history import load_clean_history
from fleetscope.sources import tables
from fleetscope.sources.topics import Topic, read_batch, read_stream, run_to_end, stream_writer, write_batch
from fleetscope.streaming import jobs
from fleetscope.streaming.silence import silence_job


def _same(left, right):
    assert left.exceptAll(right).count() == 0
    assert right.exceptAll(left).count() == 0


def _split_topic(spark, folder, path, parts, where=None):
    """Copy the readings topic into ``parts`` files under ``path`` (appended)."""
    records = tables.read_messages(spark, folder)
    if where is not None:
        records = records.where(where)
    records.repartition(parts).write.mode("append").parquet(path)


def test_enrichment_stream_equals_batch_for_any_split(spark, small):
    scratch = tempfile.mkdtemp(prefix="split-")
    _split_topic(spark, small, f"{scratch}/topic", 5)
    dims = tables.read_dimensions(spark, small)
    sink = Topic.lines(f"{scratch}/enriched")
    writer = jobs.enrichment_job(
        spark, Topic.records(f"{scratch}/topic"), sink, dims, f"{scratch}/cp", max_files_per_trigger=1
    )
    query = run_to_end(writer)
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) >= 5
    streamed = E.decode_enriched(read_batch(spark, sink), long_driver_id=True).select(*schemas.ENRICHED_COLUMNS)
    batch = E.enrich(E.decode_readings(tables.read_messages(spark, small)), dims)
    _same(streamed, batch)


def test_restart_resumes_after_last_committed_batch(spark, small):
    scratch = tempfile.mkdtemp(prefix="resume-")
    topic_path = f"{scratch}/topic"
    dims = tables.read_dimensions(spark, small)
    sink = Topic.lines(f"{scratch}/enriched")
    first_half = F.col("kafka_offset") % 2 == 0
    _split_topic(spark, small, topic_path, 3, first_half)
    run_to_end(jobs.enrichment_job(spark, Topic.records(topic_path), sink, dims, f"{scratch}/cp"))
    _split_topic(spark, small, topic_path, 3, ~first_half)
    run_to_end(jobs.enrichment_job(spark, Topic.records(topic_path), sink, dims, f"{scratch}/cp"))
    streamed = E.decode_enriched(read_batch(spark, sink), long_driver_id=True).select(*schemas.ENRICHED_COLUMNS)
    batch = E.enrich(E.decode_readings(tables.read_messages(spark, small)), dims)
    _same(streamed, batch)


def test_gear_only_fault_reaches_the_alert_topic(spark, small):
    """A reading whose only broken rule is the gear must survive both jobs.

    The reading is made up for the test: 90 km/h calls for gear 3, the car
    is in 5, and speed and rpm are within limits.
    """
    scratch = tempfile.mkdtemp(prefix="gear-")
    car_id = E.car_profiles(tables.read_dimensions(spark, small)).orderBy("car_id").first()["car_id"]
    reading = {
        "event_id": "test-gear-only",
        "event_time": "2026-03-05T10:00:00.000001",
        "car_id": int(car_id),
        "speed": 90,
        "rpm": 3000,
        "gear": 5,
    }
    record = spark.createDataFrame(
        [(None, bytearray(json.dumps(reading).encode()), "t", 0, 0, dt.datetime(2026, 3, 5, 10, 0, 1), 0)],
        schemas.TOPIC_RECORD,
    )
    record.write.parquet(f"{scratch}/topic")
    dims = tables.read_dimensions(spark, small)
    enriched_topic = Topic.lines(f"{scratch}/enriched")
    alert_topic = Topic.lines(f"{scratch}/alerts")
    run_to_end(jobs.enrichment_job(spark, Topic.records(f"{scratch}/topic"), enriched_topic, dims, f"{scratch}/e"))
    run_to_end(jobs.alert_job(spark, enriched_topic, alert_topic, f"{scratch}/a"))
    alerts = E.decode_enriched(read_batch(spark, alert_topic)).collect()
    assert len(alerts) == 1
    assert alerts[0]["expected_gear"] == 3 and alerts[0]["gear"] == 5
    assert alerts[0]["event_time"] == dt.datetime(2026, 3, 5, 10, 0, 0, 1)


def test_alert_stream_over_old_topic_accepts_fractional_gear(spark, small):
    lines = tables.read_enriched_lines(spark, small)
    batch = A.alerts(E.decode_enriched(lines))
    strict = A.alerts(E.decode_enriched(lines, strict_expected_gear=True))
    assert batch.count() > strict.count()


def test_alert_feed_from_a_time_over_batches_and_a_restart(spark, small, capsys):
    scratch = tempfile.mkdtemp(prefix="feed-")
    records = tables.read_messages(spark, small).cache()
    since = records.agg(F.expr("percentile_approx(unix_micros(kafka_time), 0.5)")).first()[0]
    start = dt.datetime.fromtimestamp(since / 1e6, dt.timezone.utc)
    dims = tables.read_dimensions(spark, small)
    printed = 0
    # Even offsets are there at the start; the second run names another start, which no longer counts.
    for part, starting in ((0, start), (1, "earliest")):
        _split_topic(spark, small, f"{scratch}/topic", 3, F.col("kafka_offset") % 2 == part)
        topic = Topic.records(f"{scratch}/topic")
        run_to_end(jobs.alert_feed_job(spark, topic, dims, f"{scratch}/alerts", f"{scratch}/cp", starting, 1))
        printed += capsys.readouterr().out.count("rules=[")
    kept = spark.read.parquet(f"{scratch}/alerts")
    assert kept.select("batch_id").distinct().count() >= 6
    first = records.where((F.col("kafka_time") >= F.lit(start)) & (F.col("kafka_offset") % 2 == 0))
    first = first.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("first"))
    expected = A.alerts(E.enrich(E.decode_readings(records, ("kafka_partition", "kafka_offset")), dims))
    expected = expected.join(first, "kafka_partition").where("kafka_offset >= first")
    _same(kept.select("kafka_partition", "kafka_offset"), expected.select("kafka_partition", "kafka_offset"))
    assert printed == kept.count() == kept.where("size(rules) > 0").count() > 0


def test_lines_start_after_the_files_that_are_there(spark):
    scratch = tempfile.mkdtemp(prefix="lines-")
    topic = Topic.lines(f"{scratch}/topic")

    def run() -> set[str]:
        lines = read_stream(spark, topic, f"{scratch}/cp", "latest")
        run_to_end(stream_writer(lines, Topic.lines(f"{scratch}/out"), f"{scratch}/cp/query"))
        return {r["value"] for r in read_batch(spark, Topic.lines(f"{scratch}/out")).collect()}

    write_batch(spark.createDataFrame([("old",)], "value string"), topic)
    assert run() == set()
    write_batch(spark.createDataFrame([("new",)], "value string"), topic)
    assert run() == {"new"}
    with pytest.raises(ValueError, match="no offsets or times"):
        read_stream(spark, topic, f"{scratch}/other", {0: 5})


def test_a_second_load_leaves_the_clean_history_as_it_is(spark, small):
    scratch = tempfile.mkdtemp(prefix="history-")
    messages, dims = tables.read_messages(spark, small), tables.read_dimensions(spark, small)
    paths = f"{scratch}/history", f"{scratch}/quarantine"
    outcomes = load_clean_history(messages, dims, *paths)
    before = [spark.read.parquet(p).checkpoint() for p in paths]
    load_clean_history(messages, dims, *paths)
    for table, path in zip(before, paths):
        _same(table, spark.read.parquet(path))
    assert before[0].count() == before[0].select("event_id").distinct().count() == outcomes.where("outcome = 'loaded'").count()
    assert before[1].count() == messages.count() - before[0].count()


def test_silences_do_not_depend_on_the_micro_batches(spark, small):
    scratch = tempfile.mkdtemp(prefix="silence-")
    records = tables.read_messages(spark, small).cache()
    cuts = records.selectExpr("percentile_approx(unix_micros(kafka_time), array(0.2, 0.5, 0.7)) AS q").first()["q"]
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, 2**62])):
        part = records.where(f"unix_micros(kafka_time) > {low} and unix_micros(kafka_time) <= {high}")
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        if i in (1, 3):
            run_to_end(silence_job(spark, Topic.records(f"{scratch}/topic"), f"{scratch}/watch", max_files_per_trigger=1))
    split = spark.read.parquet(f"{scratch}/watch/changes").drop("batch_id")
    assert split.count() > 0
    _same(split, streams.car_silence_watch(spark, small))
