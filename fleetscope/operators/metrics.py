"""Alert and fleet metrics: grouped counts, event-time windows, percentiles, top-k.

Every metric here is a grouped aggregation, which Spark computes partially
on the map side before the shuffle. A hot group (one test car sending a
large share of all messages) therefore costs one row per task at the
shuffle, never its whole share in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import rules, utc
from fleetscope.operators.summaries import per_car, summarise
from fleetscope.sources.tables import Dimensions

DEFAULT_GROUPS = ("brand_name", "color_name")
METRIC_COLUMNS = ("n_alerts", "n_speeding", "n_wrong_gear", "n_high_rpm", "max_speed", "max_rpm", "max_gear")


def alert_metrics(speed_limit: int = rules.SPEED_LIMIT, rpm_limit: int = rules.RPM_LIMIT) -> list[Column]:
    """Counts per rule and maxima over a group of alerts."""
    return [
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_if(rules.is_speeding(speed_limit)).alias("n_speeding"),
        F.count_if(rules.is_wrong_gear()).alias("n_wrong_gear"),
        F.count_if(rules.is_high_rpm(rpm_limit)).alias("n_high_rpm"),
        F.max("speed").alias("max_speed"),
        F.max("rpm").alias("max_rpm"),
        F.max("gear").alias("max_gear"),
    ]


def alert_totals(alerts: DataFrame, by: Sequence[str] = DEFAULT_GROUPS, **limits) -> DataFrame:
    """Running totals of alerts per group (by default brand and color)."""
    return alerts.groupBy(*by).agg(*alert_metrics(**limits))


def alert_windows(
    alerts: DataFrame,
    size: str = "1 hour",
    slide: str | None = None,
    by: Sequence[str] = DEFAULT_GROUPS,
    lateness: str | None = None,
    **limits,
) -> DataFrame:
    """Alert metrics per event-time window and group.

    Windows are aligned to the epoch. With ``slide`` shorter than ``size``
    each alert counts in size/slide overlapping windows. ``lateness`` sets a
    watermark, which a stream needs to close windows and free their state.
    """
    timed = alerts.where(F.col("event_time").isNotNull())
    if lateness:
        timed = timed.withWatermark("event_time", lateness)
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return timed.groupBy(window.alias("window"), *by).agg(*alert_metrics(**limits)).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *by,
        *METRIC_COLUMNS,
    )


def history_windows(
    readings: DataFrame,
    dims: Dimensions,
    size: str = "1 hour",
    slide: str | None = None,
    by: Sequence[str] = DEFAULT_GROUPS,
    **limits,
) -> DataFrame:
    """``alert_windows`` over stored readings, aggregated before the registry join.

    Every window is made of whole steps, the greatest common divisor of ``size``
    and ``slide``. Alerts are counted per step first, so that overlapping windows
    copy the steps' few rows and not the alerts.
    """
    step = math.gcd(utc.interval_micros(size), utc.interval_micros(slide or size))
    t = F.unix_micros("event_time")
    alerts = readings.where(F.col("event_time").isNotNull() & rules.any_rule(**limits))
    steps = alerts.withColumn("step", F.timestamp_micros(t - F.pmod(t, F.lit(step))))
    counted = summarise(steps, dims, ["step", *by], alert_metrics(**limits))
    if not slide:
        end = F.timestamp_micros(F.unix_micros("step") + step)
        return counted.select(F.col("step").alias("window_start"), end.alias("window_end"), *by, *METRIC_COLUMNS)
    window = F.window("step", size, slide)
    combined = [(F.sum if name.startswith("n_") else F.max)(name).alias(name) for name in METRIC_COLUMNS]
    return counted.groupBy(window.alias("window"), *by).agg(*combined).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *by, *METRIC_COLUMNS
    )


def reading_alert_counts(speed_limit: int = rules.SPEED_LIMIT, rpm_limit: int = rules.RPM_LIMIT) -> list[Column]:
    """Readings, alerts and hits per rule over a group of readings."""
    return [
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(rules.any_rule(speed_limit, rpm_limit)).alias("n_alerts"),
        F.count_if(rules.is_speeding(speed_limit)).alias("n_speeding"),
        F.count_if(rules.is_wrong_gear()).alias("n_wrong_gear"),
        F.count_if(rules.is_high_rpm(rpm_limit)).alias("n_high_rpm"),
    ]


def _with_day(readings: DataFrame) -> DataFrame:
    timed = readings.where(F.col("event_time").isNotNull())
    return timed.withColumn("day", utc.utc_date(F.col("event_time")))


def per_driver(readings: DataFrame, dims: Dimensions, **limits) -> DataFrame:
    """Readings, alerts, alert share and distinct cars per driver (null is a group)."""
    counts = reading_alert_counts(**limits)[:2]
    n_cars = F.count_distinct("car_id").alias("n_cars")
    share = (F.col("n_alerts") / F.col("n_readings")).alias("alert_share")
    return summarise(readings, dims, ["driver_id"], counts, [n_cars]).select(
        "driver_id", "n_cars", "n_readings", "n_alerts", share
    )


def per_car_day(readings: DataFrame, dims: Dimensions, **limits) -> DataFrame:
    """Readings and rule hits per registered car and UTC day."""
    return summarise(_with_day(readings), dims, ["car_id", "day"], reading_alert_counts(**limits))


def driver_days(readings: DataFrame, dims: Dimensions, **limits) -> DataFrame:
    """Per known driver and UTC day: cars driven, readings, alerts, share and rule hits, top speed."""
    counts = [*reading_alert_counts(**limits), F.max("speed").alias("max_speed")]
    n_cars = F.count_distinct("car_id").alias("n_cars")
    days = summarise(_with_day(readings), dims, ["driver_id", "day"], counts, [n_cars])
    return days.where(F.col("driver_id").isNotNull()).select(
        "driver_id",
        "day",
        "n_cars",
        "n_readings",
        "n_alerts",
        (F.col("n_alerts") / F.col("n_readings")).alias("alert_share"),
        "n_speeding",
        "n_wrong_gear",
        "n_high_rpm",
        "max_speed",
    )


def alert_rate(
    readings: DataFrame, dims: Dimensions, by: Sequence[str] = ("brand_name", "model_name"), **limits
) -> DataFrame:
    """Share of readings that alert, per group."""
    counts = summarise(readings, dims, by, reading_alert_counts(**limits)[:2])
    return counts.withColumn("alert_rate", F.col("n_alerts") / F.col("n_readings"))


def per_hour_of_day(readings: DataFrame, dims: Dimensions, **limits) -> DataFrame:
    """Readings and rule hits per UTC hour of the day."""
    timed = readings.where(F.col("event_time").isNotNull())
    hours = timed.withColumn("hour_of_day", utc.utc_hour_of_day(F.col("event_time")))
    return summarise(hours, dims, ["hour_of_day"], reading_alert_counts(**limits))


def daily_activity(readings: DataFrame, dims: Dimensions, **limits) -> DataFrame:
    """Exact distinct cars and drivers, readings and alerts per UTC day."""
    distinct = [F.count_distinct(f"{x}_id").alias(f"n_{x}s") for x in ("car", "driver")]
    days = summarise(_with_day(readings), dims, ["day"], reading_alert_counts(**limits)[:2], distinct)
    return days.select("day", "n_cars", "n_drivers", "n_readings", "n_alerts")


def hourly_distinct_cars(enriched: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Readings (exact) and distinct cars (HyperLogLog++) per UTC hour.

    Each group keeps a fixed-size sketch, so memory does not grow with the
    number of cars. At ``relative_sd`` 0.01 the sketch has 16384 registers:
    small counts are effectively exact and large ones within a few percent.
    """
    return (
        enriched.where(F.col("event_time").isNotNull())
        .groupBy(utc.utc_hour_start(F.col("event_time")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.approx_count_distinct("car_id", relative_sd).alias("n_cars_approx"),
        )
    )


def speed_percentiles(
    enriched: DataFrame, by: Sequence[str] = ("brand_name", "model_name"), accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of speed per group.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank
    error about 1/accuracy of the group's rows).
    """
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.where(F.col("speed").isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("q"))
        .select(
            *by,
            "n_readings",
            F.col("q")[0].cast("int").alias("p50_speed"),
            F.col("q")[1].cast("int").alias("p90_speed"),
            F.col("q")[2].cast("int").alias("p99_speed"),
        )
    )


def speed_bands(readings: DataFrame, dims: Dimensions, width: int = 10, **limits) -> DataFrame:
    """Readings and alerts per speed band of ``width`` km/h."""
    band = (F.floor(F.col("speed") / F.lit(width)) * F.lit(width)).cast("int")
    banded = readings.where(F.col("speed").isNotNull()).withColumn("band_start", band)
    return summarise(banded, dims, ["band_start"], reading_alert_counts(**limits)[:2])


def gear_usage(readings: DataFrame, dims: Dimensions, by: Sequence[str] = ("brand_name", "model_name")) -> DataFrame:
    """How often each gear is used per group, its share, and how often it is wrong.

    The share divides by the group's total, taken over the already
    aggregated rows (a handful of gears per group).
    """
    counts = [F.count(F.lit(1)).alias("n_readings"), F.count_if(rules.is_wrong_gear()).alias("n_wrong")]
    gears = summarise(readings.where(F.col("gear").isNotNull()), dims, [*by, "gear"], counts)
    total = F.sum("n_readings").over(Window.partitionBy(*by))
    return gears.select(*by, "gear", "n_readings", (F.col("n_readings") / total).alias("share"), "n_wrong")


def limit_backtest(
    readings: DataFrame,
    dims: Dimensions,
    speed_limits: Sequence[int],
    rpm_limits: Sequence[int],
    gear_tolerances: Sequence[int],
) -> DataFrame:
    """Alerts and alerting cars that every combination of the given limits would give.

    A reading is reduced to how many limits of each kind it exceeds, so the
    readings are counted once whatever the number of combinations. A car alerts
    under a combination exactly when its highest levels do.
    """
    tried = {"speed_limit": speed_limits, "rpm_limit": rpm_limits, "gear_tolerance": gear_tolerances}
    tried = {name: sorted(set(limits)) for name, limits in tried.items()}
    off = F.abs(F.col("expected_gear").cast("long") - F.col("gear"))
    measured = {"speed_limit": F.col("speed"), "rpm_limit": F.col("rpm"), "gear_tolerance": off}

    def level(name: str) -> Column:
        return sum((F.when(measured[name] > limit, 1).otherwise(0) for limit in tried[name]), F.lit(0))

    levels = [f"{name}_level" for name in tried]
    graded = readings.withColumns({f"{name}_level": level(name) for name in tried})
    cars = per_car(graded, dims, levels, [F.count(F.lit(1)).alias("n")])
    none, one = F.lit(0).cast("long"), F.count(F.lit(1))
    alerts = cars.groupBy(*levels).agg(F.sum("n").alias("n_alerts"), none.alias("n_cars"))
    highest = cars.groupBy("car_id").agg(*[F.max(c).alias(c) for c in levels])
    alerting = highest.groupBy(*levels).agg(none.alias("n_alerts"), one.alias("n_cars"))
    # Keeps every combination in the result when there are no readings.
    nothing = readings.sparkSession.range(1).select(
        *[F.lit(0).alias(c) for c in levels], none.alias("n_alerts"), none.alias("n_cars")
    )
    rows = alerts.unionByName(alerting).unionByName(nothing)
    exceeds = F.lit(False)
    for name, limits in tried.items():
        places = [F.struct(F.lit(i).alias("place"), F.lit(x).alias("limit")) for i, x in enumerate(limits)]
        rows = rows.withColumn(name, F.explode(F.array(*places)))
        exceeds = exceeds | (F.col(f"{name}_level") > F.col(f"{name}.place"))
    return rows.groupBy(*[F.col(f"{name}.limit").alias(name) for name in tried]).agg(
        *[F.sum(F.when(exceeds, F.col(n)).otherwise(0)).alias(n) for n in ("n_alerts", "n_cars")]
    )


def top_k(grouped: DataFrame, k: int, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows of ``grouped`` by ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so
    only k rows per partition cross the network; the numbering then runs
    over those k rows.
    """
    top = grouped.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def top_speeding_cars(speeding: DataFrame, dims: Dimensions, k: int = 10) -> DataFrame:
    """The ``k`` cars with the most speeding readings."""
    counts = [F.count(F.lit(1)).alias("n_speeding"), F.max("speed").alias("max_speed")]
    names = [F.any_value(c).alias(c) for c in ("brand_name", "model_name")]
    return top_k(
        summarise(speeding, dims, ["car_id"], counts, names),
        k,
        [F.col("n_speeding").desc(), F.col("car_id").asc()],
        ["car_id", "brand_name", "model_name", "n_speeding", "max_speed"],
    )


def top_drivers(alerts: DataFrame, dims: Dimensions, k: int = 10) -> DataFrame:
    """The ``k`` drivers whose cars raised the most alerts."""
    n_cars = F.count_distinct("car_id").alias("n_cars")
    drivers = summarise(alerts, dims, ["driver_id"], [F.count(F.lit(1)).alias("n_alerts")], [n_cars])
    return top_k(
        drivers.where(F.col("driver_id").isNotNull()),
        k,
        [F.col("n_alerts").desc(), F.col("driver_id").asc()],
        ["driver_id", "n_alerts", "n_cars"],
    )


def first_alert_per_rule(readings: DataFrame, dims: Dimensions) -> DataFrame:
    """Per car and rule: how often the rule fired and its earliest event_time.

    Aggregates per car first (one row per car), then unpivots the three
    rules, so the readings are never tripled.
    """
    aggs = []
    for rule, flag in zip(rules.RULE_NAMES, (rules.is_speeding(), rules.is_wrong_gear(), rules.is_high_rpm())):
        aggs.append(F.count_if(flag).alias(f"n_{rule}"))
        aggs.append(F.min(F.when(flag, F.col("event_time"))).alias(f"first_{rule}"))
    cars = summarise(readings, dims, ["car_id"], aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.col(f"first_{rule}").alias("first_event_time"),
                    F.col(f"n_{rule}").alias("n_times"),
                )
                for rule in rules.RULE_NAMES
            ]
        )
    )
    return (
        cars.select("car_id", stacked.alias("r"))
        .select("car_id", "r.rule", "r.first_event_time", "r.n_times")
        .where(F.col("n_times") > 0)
    )


def subtotals(alerts: DataFrame, dims: Dimensions, by: Sequence[str], **join_options) -> DataFrame:
    """Alerts, their cars and top speed for every combination of ``by``, down to the grand total.

    ``by`` names columns of the alerts or of the cars' profiles. ``level`` lists the
    columns that a row is about; the others are null, as are unknown values within a
    level. Alerts are first counted per car. All levels come from those few rows, each
    with its cars still apart, so that cars are counted without a distinct count.
    """
    own = [c for c in by if c in alerts.columns]
    counts = [F.count(F.lit(1)).alias("n_alerts"), F.max("speed").alias("max_speed")]
    cars = per_car(alerts, dims, own, counts, **join_options)
    sets = [[*chosen, "car_id"] for size in range(len(by) + 1) for chosen in combinations(by, size)]
    inside = [F.when(F.grouping(c) == 0, F.lit(c)) for c in by]
    per_level = cars.groupingSets([[F.col(c) for c in s] for s in sets], *by, "car_id").agg(
        F.array_join(F.array_compact(F.array(*inside)), ",").alias("level"),
        F.sum("n_alerts").alias("n_alerts"),
        F.max("max_speed").alias("max_speed"),
    )
    return per_level.groupBy("level", *by).agg(
        F.sum("n_alerts").alias("n_alerts"), F.count(F.lit(1)).alias("n_cars"), F.max("max_speed").alias("max_speed")
    )
