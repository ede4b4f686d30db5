"""Who drove which car: re-assigned cars, and drivers in two cars at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import utc
from fleetscope.operators import enrich as E
from fleetscope.operators.asof import as_of
from fleetscope.operators.joins import lookup_join
from fleetscope.operators.overlaps import meeting_pairs
from fleetscope.plans import sql
from fleetscope.plans.readings import decoded
from fleetscope.plans.sequences import CAR_TRIP_SESSIONS_SQL, car_trip_sessions
from fleetscope.session import work_root
from fleetscope.sources import tables


def driver_at_reading_time(spark: SparkSession, folder: str, bucket: str = "10 minutes") -> DataFrame:
    """Each reading of a registered car with the driver last recorded for the car at that time.

    The records are the enriched messages of the earlier system, which carry the
    driver of their day. ``is_reassigned`` tells whether the registry names another
    driver now.
    """
    work_root(spark)
    cars = tables.read_dimensions(spark, folder).cars.select("car_id", "driver_id")
    readings = decoded(spark, folder, with_position=True).select(
        "kafka_partition", "kafka_offset", "car_id", "event_time"
    )
    readings = lookup_join(readings.where("event_time is not null"), cars, "car_id")
    records = E.decode_enriched(tables.read_enriched_lines(spark, folder)).select("car_id", "event_time", "driver_id")
    found = as_of(readings, records, "car_id", "event_time", ["driver_id"], bucket, lambda df: df.checkpoint())
    changed = F.col("record").isNotNull() & ~F.col("record.driver_id").eqNullSafe(F.col("driver_id"))
    return found.select(
        "kafka_partition",
        "kafka_offset",
        "car_id",
        "event_time",
        F.col("record.event_time").alias("recorded_at"),
        F.col("record.driver_id").alias("recorded_driver_id"),
        "driver_id",
        changed.alias("is_reassigned"),
    )


DRIVER_AT_READING_TIME_SQL = f"""WITH {sql.DECODED_CTE},{sql.ENRICHED_LINES_CTE}, records AS (
  SELECT car_id, event_time, max(driver_id) AS driver_id FROM enriched_lines
  WHERE car_id IS NOT NULL AND event_time IS NOT NULL GROUP BY car_id, event_time
), readings AS (
  SELECT d.kafka_partition, d.kafka_offset, d.car_id, d.event_time, c.driver_id
  FROM decoded d JOIN cars c ON d.car_id = c.car_id WHERE d.event_time IS NOT NULL
)
SELECT r.kafka_partition, r.kafka_offset, r.car_id, r.event_time, e.event_time AS recorded_at,
       e.driver_id AS recorded_driver_id, r.driver_id,
       e.event_time IS NOT NULL AND e.driver_id IS DISTINCT FROM r.driver_id AS is_reassigned
FROM readings r ASOF LEFT JOIN records e ON r.car_id = e.car_id AND r.event_time >= e.event_time"""


def driver_in_two_cars(
    spark: SparkSession, folder: str, changeover: str = "30 minutes", cell: str = "1 hour"
) -> DataFrame:
    """Pairs of trips in two cars that leave their driver no time to change cars.

    ``changeover`` is the time that takes; trips closer together hint at a driver
    card that is shared or stolen.
    """
    drivers = tables.read_dimensions(spark, folder).cars.select("car_id", "driver_id").where("driver_id is not null")
    trips = lookup_join(car_trip_sessions(spark, folder), drivers, "car_id")
    # Both sides of the join read the trips.
    trips = trips.select("driver_id", "car_id", "trip_start", "trip_end").checkpoint()
    pairs = meeting_pairs(trips, "driver_id", "car_id", "trip_start", "trip_end", changeover, cell)
    sides = [
        F.col(f"{side}.{column}").alias(f"{side}_{column}")
        for side in ("first", "second")
        for column in ("car_id", "trip_start", "trip_end")
    ]
    return pairs.select("driver_id", *sides, (F.col("apart_us") / float(utc.MICROS_PER_SECOND)).alias("apart_s"))


DRIVER_IN_TWO_CARS_SQL = f"""WITH trips AS ({CAR_TRIP_SESSIONS_SQL}), t AS (
  SELECT c.driver_id, t.* FROM trips t JOIN cars c ON t.car_id = c.car_id WHERE c.driver_id IS NOT NULL
), pairs AS (
  SELECT a.driver_id, a.car_id AS first_car_id, a.trip_start AS first_trip_start, a.trip_end AS first_trip_end,
         b.car_id AS second_car_id, b.trip_start AS second_trip_start, b.trip_end AS second_trip_end,
         greatest(epoch_us(a.trip_start) - epoch_us(b.trip_end), epoch_us(b.trip_start) - epoch_us(a.trip_end), 0) AS us
  FROM t a JOIN t b ON a.driver_id = b.driver_id AND a.car_id < b.car_id
)
SELECT * EXCLUDE (us), us / 1e6 AS apart_s FROM pairs WHERE us < 1800000000"""
