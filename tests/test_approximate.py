"""Approximate metrics stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.functions import utc
from fleetscope.operators import enrich as E
from fleetscope.operators import quality as Q
from fleetscope.plans import monitoring, quality
from fleetscope.plans.readings import decoded, enriched
from fleetscope.sources import tables


def test_distinct_cars_per_hour_within_tolerance(spark, medium):
    approx = monitoring.distinct_cars_per_hour_approx(spark, medium)
    exact = (
        enriched(spark, medium)
        .where(F.col("event_time").isNotNull())
        .groupBy(utc.utc_hour_start(F.col("event_time")).alias("hour_start"))
        .agg(F.count_distinct("car_id").alias("exact"))
    )
    rows = approx.join(exact, "hour_start").collect()
    assert len(rows) == exact.count()
    for r in rows:
        limit = 1 if r.exact < 10 else 0.1 * r.exact
        assert abs(r.n_cars_approx - r.exact) <= limit


def _rank_ok(values, q, estimate):
    ordered = sorted(values)
    n = len(ordered)
    lo = max(0, int(q * n - 0.01 * n) - 1)
    hi = min(n - 1, int(q * n + 0.01 * n) + 1)
    return ordered[lo] <= estimate <= ordered[hi]


def test_speed_percentiles_within_rank_tolerance(spark, medium):
    result = {(r.brand_name, r.model_name): r for r in monitoring.speed_percentiles_by_model(spark, medium).collect()}
    speeds = (
        enriched(spark, medium)
        .where(F.col("speed").isNotNull())
        .groupBy("brand_name", "model_name")
        .agg(F.collect_list("speed").alias("s"))
        .collect()
    )
    assert len(speeds) == len(result)
    for row in speeds:
        r = result[(row.brand_name, row.model_name)]
        assert r.n_readings == len(row.s)
        for q, est in ((0.5, r.p50_speed), (0.9, r.p90_speed), (0.99, r.p99_speed)):
            assert _rank_ok(row.s, q, est)


def test_chatty_cars_bounds(spark, medium):
    got = {r.car_id: r.est_count for r in quality.chatty_cars_approx(spark, medium).collect()}
    counts = decoded(spark, medium).where(F.col("car_id").isNotNull()).groupBy("car_id").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * total:
            assert r.car_id in got and abs(got[r.car_id] - r["count"]) <= 0.005 * total
        if r["count"] < 0.005 * total:
            assert r.car_id not in got


def test_heavy_senders_finds_the_test_car(spark, medium):
    heavy = Q.heavy_senders(E.decode_readings(tables.read_messages(spark, medium)), 0.05)
    assert 1000042 in {r.car_id for r in heavy.collect()}
