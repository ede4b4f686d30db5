"""Dashboard and report jobs over enriched readings and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import rules, utc
from fleetscope.operators import alerts as A
from fleetscope.operators import metrics as M
from fleetscope.operators.enrich import with_expected_gear
from fleetscope.operators.ranking import with_ranks
from fleetscope.operators.summaries import summarise
from fleetscope.plans import sql
from fleetscope.plans.readings import decoded, enriched
from fleetscope.session import work_root
from fleetscope.sources.tables import Dimensions, read_dimensions

_METRICS_SQL = """count(*) AS n_alerts,
       count(*) FILTER (WHERE speed > 120) AS n_speeding,
       count(*) FILTER (WHERE expected_gear <> gear) AS n_wrong_gear,
       count(*) FILTER (WHERE rpm > 6000) AS n_high_rpm,
       max(speed) AS max_speed, max(rpm) AS max_rpm, max(gear) AS max_gear"""

_ALERT_FILTER = "(speed > 120 OR expected_gear <> gear OR rpm > 6000)"


def _readings(spark: SparkSession, folder: str) -> tuple[DataFrame, Dimensions]:
    """Decoded readings with the gear their speed calls for, and the car tables."""
    return with_expected_gear(decoded(spark, folder)), read_dimensions(spark, folder)


def alert_totals(spark: SparkSession, folder: str, by: Sequence[str] = M.DEFAULT_GROUPS) -> DataFrame:
    """Alert totals per group (default brand and color): counts per rule and maxima."""
    readings, dims = _readings(spark, folder)
    return summarise(A.alerts(readings), dims, by, M.alert_metrics())


ALERT_TOTALS_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT brand_name, color_name, {_METRICS_SQL}
FROM enriched WHERE {_ALERT_FILTER} GROUP BY brand_name, color_name"""


def alert_windows_tumbling(
    spark: SparkSession, folder: str, size: str = "1 hour", by: Sequence[str] = M.DEFAULT_GROUPS
) -> DataFrame:
    """Alert metrics per fixed event-time window (default one hour) and group."""
    return M.history_windows(*_readings(spark, folder), size, None, by)


ALERT_WINDOWS_TUMBLING_SQL = f"""WITH {sql.ENRICHED_CTE}, w AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start FROM enriched
  WHERE {_ALERT_FILTER} AND event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, brand_name, color_name, {_METRICS_SQL}
FROM w GROUP BY window_start, brand_name, color_name"""


def alert_windows_sliding(
    spark: SparkSession,
    folder: str,
    size: str = "1 hour",
    slide: str = "15 minutes",
    by: Sequence[str] = M.DEFAULT_GROUPS,
) -> DataFrame:
    """Alert metrics per overlapping window (default one hour every 15 minutes)."""
    return M.history_windows(*_readings(spark, folder), size, slide, by)


ALERT_WINDOWS_SLIDING_SQL = f"""WITH {sql.ENRICHED_CTE}, a AS (
  SELECT * FROM enriched WHERE {_ALERT_FILTER} AND event_time IS NOT NULL
), w AS (
  SELECT a.*, time_bucket(INTERVAL 15 MINUTE, event_time) - k * INTERVAL 15 MINUTE AS window_start
  FROM a, range(4) AS r(k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, brand_name, color_name, {_METRICS_SQL}
FROM w GROUP BY window_start, brand_name, color_name"""


def alerts_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, alerts, alert share and cars per driver."""
    return M.per_driver(*_readings(spark, folder))


ALERTS_PER_DRIVER_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT driver_id, count(DISTINCT car_id) AS n_cars, count(*) AS n_readings,
       count(*) FILTER (WHERE {_ALERT_FILTER}) AS n_alerts,
       count(*) FILTER (WHERE {_ALERT_FILTER}) / count(*) AS alert_share
FROM enriched GROUP BY driver_id"""


def driver_safety_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's place among all others by share of alerting readings; fewer alerts rank first."""
    work_root(spark)
    drivers = M.per_driver(*_readings(spark, folder)).where("driver_id is not null")
    # An exact fraction: equal shares tie, and no others.
    share = F.col("n_alerts").cast("decimal(18,0)") / F.col("n_readings").cast("decimal(18,0)")
    ranked = with_ranks(drivers, share, lambda df: df.checkpoint())
    others = F.col("n_below") + F.col("n_above") + F.col("n_equal") - 1
    return ranked.select(
        "driver_id",
        "n_readings",
        "n_alerts",
        "alert_share",
        (F.col("n_below") + 1).alias("safety_rank"),
        F.when(others > 0, 100 * F.col("n_above") / others).alias("safety_percentile"),
    )


DRIVER_SAFETY_RANKING_SQL = f"""WITH d AS ({ALERTS_PER_DRIVER_SQL})
SELECT driver_id, n_readings, n_alerts, alert_share, rank() OVER (ORDER BY alert_share) AS safety_rank,
       100 * (count(*) OVER () - count(*) OVER (ORDER BY alert_share)) / nullif(count(*) OVER () - 1, 0)
         AS safety_percentile
FROM d WHERE driver_id IS NOT NULL"""


def alert_report_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts, cars and top speed by brand, model, color and day, in every combination."""
    readings, dims = _readings(spark, folder)
    alerts = A.alerts(readings).withColumn("day", utc.utc_date(F.col("event_time")))
    report = M.subtotals(alerts, dims, ["brand_name", "model_name", "color_name", "day"])
    return report.select(
        "level", "brand_name", "model_name", "color_name", "day", "n_alerts", "n_cars", "max_speed"
    )


ALERT_REPORT_SUBTOTALS_SQL = f"""WITH {sql.ENRICHED_CTE}, a AS (
  SELECT *, CAST(event_time AS DATE) AS day FROM enriched WHERE {_ALERT_FILTER}
)
SELECT array_to_string(list_filter([
         CASE WHEN grouping(brand_name) = 0 THEN 'brand_name' END, CASE WHEN grouping(model_name) = 0 THEN 'model_name' END,
         CASE WHEN grouping(color_name) = 0 THEN 'color_name' END, CASE WHEN grouping(day) = 0 THEN 'day' END],
         lambda c: c IS NOT NULL), ',') AS level,
       brand_name, model_name, color_name, day,
       count(*) AS n_alerts, count(DISTINCT car_id) AS n_cars, max(speed) AS max_speed
FROM a GROUP BY CUBE (brand_name, model_name, color_name, day) HAVING count(*) > 0"""


def alerts_per_car_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and rule hits per car and UTC day, for daily driver reports."""
    return M.per_car_day(*_readings(spark, folder))


_READING_COUNTS_SQL = f"""count(*) AS n_readings,
       count(*) FILTER (WHERE {_ALERT_FILTER}) AS n_alerts,
       count(*) FILTER (WHERE speed > 120) AS n_speeding,
       count(*) FILTER (WHERE expected_gear <> gear) AS n_wrong_gear,
       count(*) FILTER (WHERE rpm > 6000) AS n_high_rpm"""

ALERTS_PER_CAR_DAILY_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT car_id, CAST(event_time AS DATE) AS day, {_READING_COUNTS_SQL}
FROM enriched WHERE event_time IS NOT NULL GROUP BY car_id, CAST(event_time AS DATE)"""


def alert_rate_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Share of readings that alert, per brand and model."""
    return M.alert_rate(*_readings(spark, folder))


ALERT_RATE_BY_MODEL_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT brand_name, model_name, count(*) AS n_readings,
       count(*) FILTER (WHERE {_ALERT_FILTER}) AS n_alerts,
       count(*) FILTER (WHERE {_ALERT_FILTER}) / count(*) AS alert_rate
FROM enriched GROUP BY brand_name, model_name"""


def alerts_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and rule hits per UTC hour of the day."""
    return M.per_hour_of_day(*_readings(spark, folder))


ALERTS_BY_HOUR_OF_DAY_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day, {_READING_COUNTS_SQL}
FROM enriched WHERE event_time IS NOT NULL GROUP BY hour(event_time)"""


def daily_active_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Exact active cars and drivers, readings and alerts per UTC day."""
    return M.daily_activity(*_readings(spark, folder))


DAILY_ACTIVE_CARS_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT car_id) AS n_cars, count(DISTINCT driver_id) AS n_drivers,
       count(*) AS n_readings, count(*) FILTER (WHERE {_ALERT_FILTER}) AS n_alerts
FROM enriched WHERE event_time IS NOT NULL GROUP BY CAST(event_time AS DATE)"""


def distinct_cars_per_hour_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and approximate distinct cars per UTC hour of event time."""
    return M.hourly_distinct_cars(enriched(spark, folder))


def speed_percentiles_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of speed per brand and model."""
    return M.speed_percentiles(enriched(spark, folder))


def speed_histogram(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Readings and alerts per speed band (default 10 km/h)."""
    return M.speed_bands(*_readings(spark, folder), width)


SPEED_HISTOGRAM_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT CAST(floor(speed / 10) * 10 AS INTEGER) AS band_start, count(*) AS n_readings,
       count(*) FILTER (WHERE {_ALERT_FILTER}) AS n_alerts
FROM enriched WHERE speed IS NOT NULL GROUP BY floor(speed / 10)"""


def gear_usage_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Use of each gear per brand and model, its share and how often it is wrong."""
    return M.gear_usage(*_readings(spark, folder))


GEAR_USAGE_BY_MODEL_SQL = f"""WITH {sql.ENRICHED_CTE}, g AS (
  SELECT brand_name, model_name, gear, count(*) AS n_readings,
         count(*) FILTER (WHERE expected_gear <> gear) AS n_wrong
  FROM enriched WHERE gear IS NOT NULL GROUP BY brand_name, model_name, gear
)
SELECT brand_name, model_name, gear, n_readings,
       n_readings / sum(n_readings) OVER (PARTITION BY brand_name, model_name) AS share, n_wrong
FROM g"""


def top_speeding_cars(spark: SparkSession, folder: str, k: int = 10, limit: int = rules.SPEED_LIMIT) -> DataFrame:
    """The k cars with the most speeding readings, with brand, model and top speed."""
    readings, dims = _readings(spark, folder)
    return M.top_speeding_cars(A.speeding(readings, limit), dims, k)


TOP_SPEEDING_CARS_SQL = f"""WITH {sql.ENRICHED_CTE}, s AS (
  SELECT car_id, any_value(brand_name) AS brand_name, any_value(model_name) AS model_name,
         count(*) AS n_speeding, max(speed) AS max_speed
  FROM enriched WHERE speed > 120 GROUP BY car_id
)
SELECT CAST(row_number() OVER (ORDER BY n_speeding DESC, car_id) AS INTEGER) AS rank,
       car_id, brand_name, model_name, n_speeding, max_speed
FROM s ORDER BY n_speeding DESC, car_id LIMIT 10"""


def top_drivers_by_alerts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k drivers whose cars raised the most alerts."""
    readings, dims = _readings(spark, folder)
    return M.top_drivers(A.alerts(readings), dims, k)


TOP_DRIVERS_BY_ALERTS_SQL = f"""WITH {sql.ENRICHED_CTE}, d AS (
  SELECT driver_id, count(*) AS n_alerts, count(DISTINCT car_id) AS n_cars
  FROM enriched WHERE {_ALERT_FILTER} AND driver_id IS NOT NULL GROUP BY driver_id
)
SELECT CAST(row_number() OVER (ORDER BY n_alerts DESC, driver_id) AS INTEGER) AS rank, driver_id, n_alerts, n_cars
FROM d ORDER BY n_alerts DESC, driver_id LIMIT 10"""


def car_first_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Per car and rule: when the rule first fired and how often."""
    return M.first_alert_per_rule(*_readings(spark, folder))


CAR_FIRST_ALERT_SQL = f"""WITH {sql.FLAGGED_CTE}, r AS (
  SELECT car_id, 'speeding' AS rule, event_time FROM flagged WHERE is_speeding
  UNION ALL SELECT car_id, 'wrong_gear', event_time FROM flagged WHERE is_wrong_gear
  UNION ALL SELECT car_id, 'high_rpm', event_time FROM flagged WHERE is_high_rpm
)
SELECT car_id, rule, min(event_time) AS first_event_time, count(*) AS n_times FROM r GROUP BY car_id, rule"""


def driver_daily_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and UTC day: cars, readings, alerts, alert share, hits per rule and top speed.

    A coaching report: readings without a known driver or event time are left out.
    """
    return M.driver_days(*_readings(spark, folder))


DRIVER_DAILY_SCORECARD_SQL = f"""WITH {sql.ENRICHED_CTE}
SELECT driver_id, CAST(event_time AS DATE) AS day, count(DISTINCT car_id) AS n_cars, count(*) AS n_readings,
       count(*) FILTER (WHERE {_ALERT_FILTER}) AS n_alerts,
       count(*) FILTER (WHERE {_ALERT_FILTER}) / count(*) AS alert_share,
       count(*) FILTER (WHERE speed > 120) AS n_speeding,
       count(*) FILTER (WHERE expected_gear <> gear) AS n_wrong_gear,
       count(*) FILTER (WHERE rpm > 6000) AS n_high_rpm,
       max(speed) AS max_speed
FROM enriched WHERE driver_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY driver_id, CAST(event_time AS DATE)"""


def alert_limit_backtest(
    spark: SparkSession,
    folder: str,
    speed_limits: Sequence[int] = (100, 110, 120, 130, 140),
    rpm_limits: Sequence[int] = (5000, 5500, 6000, 6500, 7000),
    gear_tolerances: Sequence[int] = (0, 1),
) -> DataFrame:
    """Alerts and alerting cars under other rule limits, to choose limits before the live job changes."""
    return M.limit_backtest(*_readings(spark, folder), speed_limits, rpm_limits, gear_tolerances)


ALERT_LIMIT_BACKTEST_SQL = f"""WITH {sql.ENRICHED_CTE}, limits AS (
  SELECT s AS speed_limit, r AS rpm_limit, g AS gear_tolerance
  FROM unnest([100, 110, 120, 130, 140]) AS a(s), unnest([5000, 5500, 6000, 6500, 7000]) AS b(r),
       unnest([0, 1]) AS c(g)
)
SELECT speed_limit, rpm_limit, gear_tolerance, count(car_id) AS n_alerts, count(DISTINCT car_id) AS n_cars
FROM limits LEFT JOIN enriched ON speed > speed_limit OR rpm > rpm_limit
     OR abs(CAST(expected_gear AS BIGINT) - gear) > gear_tolerance
GROUP BY ALL"""
