"""Per-car sequence jobs: trips and sustained alert streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import rules
from fleetscope.operators import alerts as A
from fleetscope.operators import quality as Q
from fleetscope.operators import sequences as SQ
from fleetscope.operators.joins import lookup_join
from fleetscope.plans import sql
from fleetscope.plans.readings import decoded, enriched
from fleetscope.session import work_root
from fleetscope.sources.tables import read_dimensions


def _checkpoint(spark: SparkSession):
    """Materialize into the shared checkpoint folder (survives executor loss)."""
    work_root(spark)
    return lambda df: df.checkpoint()


def car_trip_sessions(spark: SparkSession, folder: str, gap: str = "5 minutes", bucket: str = "1 hour") -> DataFrame:
    """Each car's trips: readings separated by pauses longer than ``gap``.

    The per-bucket segments are checkpointed, so the topic is decoded once.
    """
    return SQ.trips(A.rule_flags(enriched(spark, folder)), gap, bucket, materialize=_checkpoint(spark))


CAR_TRIP_SESSIONS_SQL = f"""WITH {sql.FLAGGED_CTE}, l AS (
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


def alert_streaks(spark: SparkSession, folder: str, min_len: int = 3, bucket: str = "1 hour") -> DataFrame:
    """Runs of at least ``min_len`` consecutive alerting readings of one car.

    The per-bucket segments are checkpointed, so the topic is decoded once.
    """
    return SQ.streaks(A.rule_flags(enriched(spark, folder)), min_len, bucket, materialize=_checkpoint(spark))


_ORDER = (
    "event_time, event_id NULLS FIRST, speed NULLS FIRST, rpm NULLS FIRST, gear NULLS FIRST, "
    "expected_gear NULLS FIRST, is_speeding NULLS FIRST, is_wrong_gear NULLS FIRST, is_high_rpm NULLS FIRST, "
    "is_alert NULLS FIRST"
)

ALERT_STREAKS_SQL = f"""WITH {sql.FLAGGED_CTE}, o AS (
  SELECT *, sum(CASE WHEN is_alert THEN 0 ELSE 1 END)
            OVER (PARTITION BY car_id ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged WHERE event_time IS NOT NULL
)
SELECT car_id, min(event_time) AS streak_start, max(event_time) AS streak_end, count(*) AS n_readings
FROM o WHERE is_alert GROUP BY car_id, run HAVING count(*) >= 3"""


def alert_episodes(spark: SparkSession, folder: str, gap: str = "5 minutes", bucket: str = "1 hour") -> DataFrame:
    """A car's alerts merged into episodes: alerts no more than ``gap`` apart belong together.

    The trip logic over the alerting readings only, for incident review:
    each episode's first and last alert, its number of alerts and top speed.
    """
    flagged = A.rule_flags(enriched(spark, folder))
    alerting = flagged.where("is_alert")
    trips = SQ.trips(alerting, gap, bucket, materialize=_checkpoint(spark))
    return trips.select(
        "car_id",
        trips["trip_start"].alias("episode_start"),
        trips["trip_end"].alias("episode_end"),
        trips["n_readings"].alias("n_alerts"),
        "max_speed",
    )


ALERT_EPISODES_SQL = f"""WITH {sql.FLAGGED_CTE}, l AS (
  SELECT *, lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time) AS prev
  FROM flagged WHERE event_time IS NOT NULL AND is_alert
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY car_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS episode
  FROM l
)
SELECT car_id, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS n_alerts,
       max(speed) AS max_speed
FROM s GROUP BY car_id, episode"""


def alert_episode_details(
    spark: SparkSession, folder: str, gap: str = "5 minutes", bucket: str = "1 hour"
) -> DataFrame:
    """Alert episodes with their peak speed and rpm and the rules broken, for incident review.

    An alert without an event time cannot be placed and belongs to no episode.
    """
    flags = [f"is_{rule}" for rule in rules.RULE_NAMES]
    alerting = A.rule_flags(enriched(spark, folder)).where("is_alert")
    trips = SQ.trips(alerting, gap, bucket, _checkpoint(spark), ["speed", "rpm", *flags])
    broken = [F.when(F.col(f"max_is_{rule}"), F.lit(rule)) for rule in rules.RULE_NAMES]
    return trips.select(
        "car_id",
        F.col("trip_start").alias("episode_start"),
        F.col("trip_end").alias("episode_end"),
        F.col("n_readings").alias("n_alerts"),
        "max_speed",
        "max_rpm",
        F.array_compact(F.array(*broken)).alias("rules"),
    )


ALERT_EPISODE_DETAILS_SQL = f"""WITH {sql.FLAGGED_CTE}, l AS (
  SELECT *, lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time) AS prev
  FROM flagged WHERE event_time IS NOT NULL AND is_alert
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY car_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS episode
  FROM l
)
SELECT car_id, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS n_alerts,
       max(speed) AS max_speed, max(rpm) AS max_rpm,
       list_filter([CASE WHEN bool_or(is_speeding) THEN 'speeding' END,
                    CASE WHEN bool_or(is_wrong_gear) THEN 'wrong_gear' END,
                    CASE WHEN bool_or(is_high_rpm) THEN 'high_rpm' END], lambda r: r IS NOT NULL) AS rules
FROM s GROUP BY car_id, episode"""


def _plausible(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per event id that has a car, a time and a speed from 0 to 200."""
    firsts = Q.first_copies(decoded(spark, folder, with_position=True))
    return firsts.where("car_id is not null and event_time is not null and speed between 0 and 200")


_PLAUSIBLE_CTE = f"""{sql.DECODED_CTE}, firsts AS (
  SELECT event_id, event_time, car_id, speed, rpm
  FROM decoded WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_time, kafka_partition, kafka_offset) = 1
), plausible AS (
  SELECT * FROM firsts WHERE car_id IS NOT NULL AND event_time IS NOT NULL AND speed BETWEEN 0 AND 200
)"""


def car_daily_usage(spark: SparkSession, folder: str, max_gap: str = "10 seconds") -> DataFrame:
    """Distance, driving time and idling time per car and day, for maintenance and fuel reports."""
    return SQ.daily_usage(_plausible(spark, folder), max_gap)


CAR_DAILY_USAGE_SQL = f"""WITH {_PLAUSIBLE_CTE}, n AS (
  SELECT *, epoch_us(lead(event_time) OVER (PARTITION BY car_id ORDER BY event_time, event_id))
            - epoch_us(event_time) AS gap
  FROM plausible
), h AS (SELECT *, CASE WHEN gap <= 10000000 THEN gap ELSE 0 END AS held FROM n)
SELECT car_id, CAST(event_time AS DATE) AS day, count(*) AS n_readings, sum(speed * held) / 3.6e9 AS distance_km,
       sum(CASE WHEN speed > 0 THEN held ELSE 0 END) / 1e6 AS driving_s,
       sum(CASE WHEN speed = 0 AND rpm > 0 THEN held ELSE 0 END) / 1e6 AS idle_s
FROM h GROUP BY car_id, CAST(event_time AS DATE)"""


def harsh_driving_events(
    spark: SparkSession, folder: str, min_change: int = 10, within: str = "2 seconds"
) -> DataFrame:
    """Sudden braking and acceleration between successive readings, with the driver, for coaching."""
    changes = SQ.harsh_changes(_plausible(spark, folder), min_change, within)
    dims = read_dimensions(spark, folder)
    drivers = dims.cars.select("car_id", "driver_id")
    return lookup_join(changes, drivers, "car_id", "left", split_hot_keys=False).select(
        "event_id", "car_id", "driver_id", "event_time", "previous_speed", "speed", "speed_change"
    )


HARSH_DRIVING_EVENTS_SQL = f"""WITH {_PLAUSIBLE_CTE}, p AS (
  SELECT *, lag(speed) OVER w AS previous_speed, epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS gap
  FROM plausible WINDOW w AS (PARTITION BY car_id ORDER BY event_time, event_id)
)
SELECT event_id, p.car_id, driver_id, event_time, previous_speed, speed, speed - previous_speed AS speed_change
FROM p LEFT JOIN cars c ON p.car_id = c.car_id
WHERE gap > 0 AND gap <= 2000000 AND abs(speed - previous_speed) >= 10"""
