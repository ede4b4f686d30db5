"""Topic reads and writes, and the jobs whose output is not a fixed SQL result."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators import enrich as E
from fleetscope.plans import  quality, streams
from fleetscope.plans.readings import decoded
from fleetscope.sources import tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_source_from_latest_returns_nothing_on_a_first_run(spark, small):
    assert streams.topic_stream_source(spark, small, starting="latest").count() == 0
    assert streams.topic_stream_source(spark, small).count() == tables.read_messages(spark, small).count()


def test_start_offsets_skip_earlier_messages_of_named_partitions(spark, small):
    records = tables.read_messages(spark, small)
    first = {r[0]: r[1] for r in records.groupBy("kafka_partition").agg(F.min("kafka_offset")).collect()}
    offsets = {0: first[0] + 10, 3: first[3] + 25}
    got = streams.stream_start_offsets(spark, small, offsets)
    want = E.decode_readings(records, keep=("kafka_partition", "kafka_offset")).where(
        ~((F.col("kafka_partition") == 0) & (F.col("kafka_offset") < offsets[0]))
        & ~((F.col("kafka_partition") == 3) & (F.col("kafka_offset") < offsets[3]))
    )
    _same(got, want)


def test_stream_dedup_keeps_one_reading_per_event_id(spark, small):
    got = streams.stream_dedup_readings(spark, small)
    firsts = quality.dedup_readings(spark, small).select(*schemas.READING_COLUMNS)
    assert got.count() == got.select("event_id").distinct().count() == firsts.count()
    variants = quality.duplicate_events(spark, small).where(F.col("n_variants") > 1).select("event_id")
    _same(got.join(variants, "event_id", "left_anti"), firsts.join(variants, "event_id", "left_anti"))


def test_published_and_streamed_topics_decode_back(spark, small):
    readings = decoded(spark, small)
    for job in (streams.topic_batch_publish, streams.topic_stream_sink):
        back = job(spark, small)
        _same(back.select(*schemas.READING_COLUMNS), readings)
        assert back.where(F.col("value") == "{}").count() == readings.where(
            F.greatest(*[F.col(c).isNotNull() for c in schemas.READING_COLUMNS]) == F.lit(False)
        ).count()


def test_quarantine_and_valid_readings_cover_every_message(spark, small):
    total = tables.read_messages(spark, small).count()
    rejected = quality.quarantined_messages(spark, small)
    valid = quality.valid_readings(spark, small)
    assert rejected.count() + valid.count() == total
    assert valid.where(F.greatest(*[F.col(c).isNull() for c in schemas.READING_COLUMNS])).count() == 0
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "null_value", "not_json_object", "missing_field", "bad_type", "out_of_range"
    }


def test_console_sink_runs_in_every_mode(spark, small):
    assert streams.console_sink(spark, small, "append").count() > 0
    assert streams.console_sink(spark, small, "complete").count() > 0


def test_kafka_topics_go_through_spark_kafka_connector(spark):
    import pytest

    from fleetscope.sources.topics import Topic, read_batch, read_stream

    # Nothing listens at this address; the read fails at the connector lookup
    # (the connector package is not installed here) before any connection.
    topic = Topic.kafka("broker.invalid:9092", "sensor-readings")
    for read in (lambda: read_batch(spark, topic), lambda: read_stream(spark, topic, "/nonexistent")):
        with pytest.raises(Exception, match="(?i)kafka"):
            read()


def test_quarantine_equals_the_rejected_validation_rows(spark, small):
    rejected = quality.reading_validation(spark, small).where(F.col("status") == "rejected").drop("status")
    quarantined = quality.quarantined_messages(spark, small).select("kafka_partition", "kafka_offset", "reason")
    _same(quarantined, rejected)


def test_published_sensor_data_equals_the_generated_table(spark, small):
    from fleetscope.plans import generation

    published = generation.sensor_data_generation(spark, small, ticks=3, seed=9)
    table = generation.synthetic_readings(spark, small, ticks=3, seed=9)
    _same(published, table)


def test_bounded_dedup_state_gives_the_same_ids_when_copies_arrive_within_the_bound(spark, small):
    exact = streams.stream_dedup_readings(spark, small)
    bounded = streams.stream_dedup_readings(spark, small, keep_ids_for="3650 days")
    assert bounded.count() == exact.count()
    _same(bounded.select("event_id"), exact.select("event_id"))
