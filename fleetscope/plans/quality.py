"""Data-quality jobs over the readings topic and the old enriched topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions import codec, utc
from fleetscope.operators import alerts as A
from fleetscope.operators import enrich as E
from fleetscope.operators import quality as Q
from fleetscope.plans import sql
from fleetscope.plans.readings import decoded
from fleetscope.session import run_folder
from fleetscope.sources import tables

_POSITION = ("kafka_partition", "kafka_offset", "kafka_time")


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate(tables.read_messages(spark, folder), keep=_POSITION)


def reading_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with status valid or rejected and the first reason it fails."""
    return _validated(spark, folder).select("kafka_partition", "kafka_offset", "status", "reason")


_PRESENT = " OR ".join(
    f"json_type(obj, '$.{c}') IS NULL OR json_type(obj, '$.{c}') = 'NULL'" for c in schemas.READING_COLUMNS
)
_TYPED_NULL = " OR ".join(f"{c} IS NULL" for c in schemas.READING_COLUMNS)
VALIDATED_CTE = f"""{sql.DECODED_CTE}, validated AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN obj IS NULL THEN 'not_json_object'
    WHEN {_PRESENT} THEN 'missing_field'
    WHEN {_TYPED_NULL} THEN 'bad_type'
    WHEN speed NOT BETWEEN 0 AND 200 OR rpm NOT BETWEEN 0 AND 8000 OR gear NOT BETWEEN 1 AND 7 THEN 'out_of_range'
  END AS reason
  FROM decoded
)"""

READING_VALIDATION_SQL = f"""WITH {VALIDATED_CTE}
SELECT kafka_partition, kafka_offset, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
FROM validated"""


def write_checked(spark: SparkSession, folder: str, table: str) -> None:
    """Validate the topic into one Parquet table, by UTC date of arrival.

    Rejected messages keep their raw text and reason, valid ones their typed
    fields; ``read_rejected`` and ``read_valid`` give either part. A run replaces
    the dates it covers, so running it again leaves the same rows.
    """
    rejected = F.col("status") == "rejected"
    checked = _validated(spark, folder).select(
        *_POSITION,
        *[F.when(~rejected, F.col(c)).alias(c) for c in schemas.READING_COLUMNS],
        F.when(rejected, codec.as_text(F.col("value"))).alias("value"),
        "status",
        "reason",
        utc.utc_date(F.col("kafka_time")).alias("arrival_date"),
    )
    (
        checked.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_date")
        .parquet(table)
    )


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """The messages set aside by ``write_checked``, with raw text and reason."""
    return spark.read.parquet(table).where(F.col("status") == "rejected").select(*_POSITION, "value", "reason")


def read_valid(spark: SparkSession, table: str) -> DataFrame:
    """The good readings of ``write_checked``, typed and ready for enrichment."""
    return spark.read.parquet(table).where(F.col("status") == "valid").select(*_POSITION, *schemas.READING_COLUMNS)


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that fail validation, with raw text and reason, as set aside on the way to enrichment."""
    table = f"{run_folder(spark, 'validation')}/checked"
    write_checked(spark, folder, table)
    return read_rejected(spark, table)


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that pass validation, landed as a typed Parquet history table."""
    table = f"{run_folder(spark, 'validation')}/checked"
    write_checked(spark, folder, table)
    return read_valid(spark, table)


VALID_READINGS_SQL = f"""WITH {VALIDATED_CTE}
SELECT kafka_partition, kafka_offset, kafka_time, event_id, event_time, car_id, speed, rpm, gear
FROM validated WHERE reason IS NULL"""


def unmatched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the enrichment drops, with the reason: no_car, unknown_model or no_color."""
    return Q.unmatched(decoded(spark, folder, with_position=True), tables.read_dimensions(spark, folder))


UNMATCHED_READINGS_SQL = f"""WITH {sql.DECODED_CTE}, cls AS (
  SELECT c.car_id,
         CASE WHEN m.model_id IS NULL THEN 'unknown_model' WHEN k.color_id IS NULL THEN 'no_color' END AS car_reason
  FROM cars c LEFT JOIN car_models m ON c.model_id = m.model_id LEFT JOIN car_colors k ON c.color_id = k.color_id
)
SELECT d.kafka_partition, d.kafka_offset, d.car_id,
       CASE WHEN cls.car_id IS NULL THEN 'no_car' ELSE cls.car_reason END AS reason
FROM decoded d LEFT JOIN cls ON d.car_id = cls.car_id
WHERE cls.car_id IS NULL OR cls.car_reason IS NOT NULL"""


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids that arrive in more than one message, with variants and arrival span."""
    return Q.duplicate_event_ids(decoded(spark, folder, with_position=True))


DUPLICATE_EVENTS_SQL = f"""WITH {sql.DECODED_CTE}
SELECT event_id, count(*) AS n_messages,
       count(DISTINCT {{'t': event_time, 'c': car_id, 's': speed, 'r': rpm, 'g': gear}}) AS n_variants,
       min(kafka_time) AS first_kafka_time, max(kafka_time) AS last_kafka_time
FROM decoded WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2"""


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per event id: the first copy to reach the topic."""
    return Q.first_copies(decoded(spark, folder, with_position=True))


_FIRST_COPIES_CTE = f"""{sql.DECODED_CTE}, firsts AS (
  SELECT event_id, event_time, car_id, speed, rpm, gear, kafka_partition, kafka_offset, kafka_time
  FROM decoded WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_time, kafka_partition, kafka_offset) = 1
)"""

DEDUP_READINGS_SQL = f"WITH {_FIRST_COPIES_CTE} SELECT * FROM firsts"


def deduplicated_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts counted once per event id, from the first copy of each reading."""
    firsts = Q.first_copies(decoded(spark, folder, with_position=True))
    readings = firsts.select(*schemas.READING_COLUMNS)
    return A.alerts(E.enrich(readings, tables.read_dimensions(spark, folder)))


DEDUPLICATED_ALERTS_SQL = f"""WITH {_FIRST_COPIES_CTE},{sql.PROFILES_CTE}
SELECT f.event_id, f.event_time, f.car_id, f.speed, f.rpm, f.gear,
       CAST(floor((CAST(f.speed AS BIGINT) + 15) / 30) AS INTEGER) AS expected_gear,
       p.driver_id, p.brand_name, p.model_name, p.color_name
FROM firsts f JOIN profiles p ON f.car_id = p.car_id
WHERE f.speed > 120 OR CAST(floor((CAST(f.speed AS BIGINT) + 15) / 30) AS INTEGER) <> f.gear OR f.rpm > 6000"""


def late_readings(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Readings that reached the topic more than ``lateness`` after they were taken."""
    return Q.late(decoded(spark, folder, with_position=True), lateness)


LATE_READINGS_SQL = f"""WITH {sql.DECODED_CTE}
SELECT kafka_partition, kafka_offset, event_id, car_id, event_time, kafka_time,
       (epoch_us(kafka_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM decoded WHERE event_time IS NOT NULL AND epoch_us(kafka_time) - epoch_us(event_time) > 600000000"""


def clock_skew_readings(
    spark: SparkSession, folder: str, ahead: str = "1 minute", behind: str = "30 days"
) -> DataFrame:
    """Readings stamped after they arrived, or far before, by a wrong device clock."""
    return Q.clock_skew(decoded(spark, folder, with_position=True), ahead, behind)


CLOCK_SKEW_READINGS_SQL = f"""WITH {sql.DECODED_CTE}
SELECT kafka_partition, kafka_offset, event_id, car_id, event_time, kafka_time,
       (epoch_us(event_time) - epoch_us(kafka_time)) / 1e6 AS skew_seconds
FROM decoded WHERE event_time IS NOT NULL AND (
  epoch_us(event_time) - epoch_us(kafka_time) > 60000000
  OR epoch_us(event_time) - epoch_us(kafka_time) < -2592000000000)"""


def unregistered_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Car ids that send readings but are missing from the registry."""
    cars = tables.read_dimensions(spark, folder).cars
    return Q.unregistered(decoded(spark, folder, with_position=True), cars)


UNREGISTERED_CARS_SQL = f"""WITH {sql.DECODED_CTE}
SELECT car_id, count(*) AS n_messages, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       max(kafka_time) AS last_kafka_time
FROM decoded WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT car_id FROM cars) GROUP BY car_id"""


def car_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest reading of every reporting car, for a fleet map or status page."""
    return Q.latest_state(decoded(spark, folder, with_position=True))


CAR_LATEST_STATE_SQL = f"""WITH {sql.DECODED_CTE}
SELECT car_id, event_time AS last_event_time, speed AS last_speed, rpm AS last_rpm, gear AS last_gear,
       n_readings
FROM (
  SELECT *, count(*) OVER (PARTITION BY car_id) AS n_readings
  FROM decoded WHERE car_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY car_id
          ORDER BY event_time DESC, kafka_time DESC, kafka_partition DESC, kafka_offset DESC) = 1
)"""


def silent_cars(
    spark: SparkSession, folder: str, window: str = "24 hours", as_of: dt.datetime | None = None
) -> DataFrame:
    """Registered cars with no reading in the last ``window`` before ``as_of``.

    By default that is the latest arrival: one value, read once from the
    arrival-time column and passed to the job as a constant.
    """
    if as_of is None:
        arrivals = tables.read_table(spark, folder, "sensor_messages", schemas.TOPIC_RECORD)
        as_of = arrivals.agg(F.max("kafka_time")).first()[0]
    cars = tables.read_dimensions(spark, folder).cars
    return Q.silent(decoded(spark, folder), cars, F.lit(as_of).cast("timestamp"), window)


SILENT_CARS_SQL = f"""WITH {sql.DECODED_CTE}, cutoff AS (SELECT max(kafka_time) AS t FROM decoded),
r AS (SELECT car_id, event_time FROM decoded WHERE car_id IS NOT NULL AND event_time IS NOT NULL)
SELECT c.car_id, c.driver_id,
       (SELECT max(event_time) FROM r WHERE r.car_id = c.car_id AND r.event_time <= (SELECT t FROM cutoff))
         AS last_event_time
FROM cars c
WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.car_id = c.car_id
  AND r.event_time > (SELECT t FROM cutoff) - INTERVAL 24 HOUR AND r.event_time <= (SELECT t FROM cutoff))"""


def chatty_cars_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Cars sending at least ``share`` of all readings, such as test rigs."""
    return Q.heavy_senders(decoded(spark, folder), share)


CHATTY_CARS_APPROX_SQL = f"""WITH {sql.DECODED_CTE}, c AS (
  SELECT car_id, count(*) AS est_count FROM decoded WHERE car_id IS NOT NULL GROUP BY car_id
)
SELECT car_id, est_count FROM c WHERE est_count >= 0.01 * (SELECT sum(est_count) FROM c)"""


def enriched_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the old enriched topic written more than once, with their event id."""
    repeats = Q.repeated_lines(tables.read_enriched_lines(spark, folder))
    return E.decode_enriched(repeats, keep=("n_copies", "value")).select("value", "event_id", "n_copies")


ENRICHED_REPLAYS_SQL = f"""WITH {sql.ENRICHED_LINES_CTE}
SELECT value, any_value(event_id) AS event_id, count(*) AS n_copies
FROM enriched_lines GROUP BY value HAVING count(*) >= 2"""
