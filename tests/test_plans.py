"""Physical plans: lookups broadcast, JSON parsed once, no Python per row, pruned scans."""

from __future__ import annotations

import pytest

from fleetscope.plans import monitoring, quality, readings, sequences


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        monitoring.alert_totals,
        monitoring.alert_windows_tumbling,
        quality.reading_validation,
        quality.car_latest_state,
        sequences.car_trip_sessions,
    ],
)
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_enrichment_broadcasts_the_registry_and_parses_once(spark, small):
    plan = _plan(readings.enriched_readings(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("from_json(") == 1


def test_readings_scan_reads_only_what_it_needs(spark, small):
    df = readings.decode_readings(spark, small)
    df.write.format("noop").mode("overwrite").save()
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "msg_key" not in scan and "topic:" not in scan and "kafka_time_type" not in scan


def test_large_registry_is_kept_partitioned_for_stream_joins(spark, small):
    from fleetscope.operators import enrich as E
    from fleetscope.sources import tables
    from fleetscope.streaming import jobs

    dims = tables.read_dimensions(spark, small)
    profiles = jobs.registry_profiles(dims, broadcast_max_rows=0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = tables.read_messages(spark, small)
        joined = jobs.enrich_stream(records, profiles, broadcast_max_rows=0)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        registry_side = plan[plan.index("Scan ExistingRDD") - 200 : plan.index("Scan ExistingRDD")]
        assert "SortMergeJoin" in plan and "Exchange" not in registry_side
        batch = E.enrich(E.decode_readings(records), dims)
        assert joined.exceptAll(batch).count() == 0 and batch.exceptAll(joined).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
