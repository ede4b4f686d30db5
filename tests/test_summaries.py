"""Summaries that aggregate before the registry join, and neighbouring readings."""

from __future__ import annotations

import datetime as dt

from helpers import normalise, spark_rows

from fleetscope.operators import alerts as A
from fleetscope.operators import metrics as M
from fleetscope.operators import sequences as SQ
from fleetscope.operators.enrich import enrich, with_expected_gear
from fleetscope.operators.summaries import summarise
from fleetscope.plans.readings import decoded
from fleetscope.sources.tables import read_dimensions

READING = "event_id string, event_time timestamp, car_id int, speed int, rpm int, gear int"
START = dt.datetime(2026, 3, 2, 23, 59, 50, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    """Readings made up for the test: second, car, speed and rpm."""
    made = [(f"e{i}", START + dt.timedelta(seconds=s), car, v, rpm, 1) for i, (s, car, v, rpm) in enumerate(rows)]
    return spark.createDataFrame(made, READING)


def test_large_registry_meets_aggregated_rows_only(spark, small):
    readings, dims = decoded(spark, small), read_dimensions(spark, small)
    alerts = A.alerts(with_expected_gear(readings))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = summarise(alerts, dims, M.DEFAULT_GROUPS, M.alert_metrics(), dim_rows=10**9)
        plan = totals._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") == 1 and "SortMergeJoin" in plan
        # The plan is printed from the result down to the scans.
        join = plan.index("SortMergeJoin")
        assert "HashAggregate" in plan[join : plan.index("from_json(")]
        expected = M.alert_totals(A.alerts(enrich(readings, dims)))
        assert normalise(spark_rows(totals)) == normalise(spark_rows(expected))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_harsh_changes_by_hand(spark):
    rows = [(0, 1, 50, 900), (1, 1, 60, 900), (3, 1, 45, 900), (6, 1, 90, 900), (7, 1, 99, 900), (7, 2, 0, 900)]
    for bucket in ("1 second", "10 minutes"):
        found = SQ.harsh_changes(_readings(spark, rows), bucket=bucket).orderBy("event_time")
        assert [(r.event_id, r.previous_speed, r.speed_change) for r in found.collect()] == [
            ("e1", 50, 10),
            ("e2", 60, -15),
        ]


def test_daily_usage_by_hand(spark):
    rows = [(0, 1, 36, 900), (5, 1, 0, 700), (15, 1, 0, 0), (16, 1, 72, 900), (27, 1, 72, 900)]
    for bucket in ("3 seconds", "1 hour"):
        days = SQ.daily_usage(_readings(spark, rows), bucket=bucket).orderBy("day").collect()
        assert [(r.day.day, r.n_readings, round(r.distance_km, 9), r.driving_s, r.idle_s) for r in days] == [
            (2, 2, 0.05, 5.0, 10.0),
            (3, 3, 0.0, 0.0, 0.0),
        ]


def test_backtest_keeps_every_combination_without_readings(spark, small):
    readings = with_expected_gear(_readings(spark, [(0, -1, 200, 8000)]))
    found = M.limit_backtest(readings, read_dimensions(spark, small), [100, 100, 120], [5000], [0, 1])
    assert sorted(map(tuple, found.collect())) == [(s, 5000, g, 0, 0) for s in (100, 120) for g in (0, 1)]
