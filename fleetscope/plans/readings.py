"""Jobs that decode the readings topic and enrich it with the car tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import rules
from fleetscope.operators import enrich as E
from fleetscope.plans import sql
from fleetscope.sources import tables


def decoded(spark: SparkSession, folder: str, with_position: bool = False) -> DataFrame:
    keep = ("kafka_partition", "kafka_offset", "kafka_time") if with_position else ()
    return E.decode_readings(tables.read_messages(spark, folder), keep=keep)


def enriched(spark: SparkSession, folder: str, with_position: bool = False) -> DataFrame:
    dims = tables.read_dimensions(spark, folder)
    return E.enrich(decoded(spark, folder, with_position), dims)


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every readings-topic message as six typed fields; bad input gives nulls."""
    return decoded(spark, folder)


DECODE_READINGS_SQL = f"WITH {sql.DECODED_CTE} SELECT event_id, event_time, car_id, speed, rpm, gear FROM decoded"


def expected_gear(spark: SparkSession, folder: str) -> DataFrame:
    """The gear each reading's speed calls for (speed / 30, half up, unclamped)."""
    return decoded(spark, folder).select(
        "event_id", "speed", rules.expected_gear(F.col("speed")).alias("expected_gear")
    )


EXPECTED_GEAR_SQL = (
    f"WITH {sql.DECODED_CTE} SELECT event_id, speed, "
    "CAST(floor((CAST(speed AS BIGINT) + 15) / 30) AS INTEGER) AS expected_gear FROM decoded"
)


def join_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings with their car's driver, model key and color key."""
    dims = tables.read_dimensions(spark, folder)
    return E.join_cars(decoded(spark, folder), dims.cars)


JOIN_CARS_SQL = f"""WITH {sql.DECODED_CTE}
SELECT d.event_id, d.event_time, d.car_id, d.speed, d.rpm, d.gear, c.driver_id, c.model_id, c.color_id
FROM decoded d JOIN cars c ON d.car_id = c.car_id"""


def join_models(spark: SparkSession, folder: str) -> DataFrame:
    """Car-matched readings with brand and model names; unlisted models dropped."""
    dims = tables.read_dimensions(spark, folder)
    return E.join_models(E.join_cars(decoded(spark, folder), dims.cars), dims.models)


JOIN_MODELS_SQL = f"""WITH {sql.DECODED_CTE}
SELECT d.event_id, d.event_time, d.car_id, d.speed, d.rpm, d.gear, c.driver_id, c.model_id, c.color_id,
       m.car_brand, m.car_model
FROM decoded d JOIN cars c ON d.car_id = c.car_id JOIN car_models m ON c.model_id = m.model_id"""


def join_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Model-matched readings with the color name; unknown colors dropped."""
    dims = tables.read_dimensions(spark, folder)
    with_models = E.join_models(E.join_cars(decoded(spark, folder), dims.cars), dims.models)
    return E.join_colors(with_models, dims.colors)


JOIN_COLORS_SQL = f"""WITH {sql.DECODED_CTE}
SELECT d.event_id, d.event_time, d.car_id, d.speed, d.rpm, d.gear, c.driver_id, c.model_id, c.color_id,
       m.car_brand, m.car_model, k.color_name
FROM decoded d JOIN cars c ON d.car_id = c.car_id JOIN car_models m ON c.model_id = m.model_id
JOIN car_colors k ON c.color_id = k.color_id"""


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings with expected gear, driver, brand, model and color."""
    return enriched(spark, folder)


ENRICHED_READINGS_SQL = f"WITH {sql.ENRICHED_CTE} SELECT {sql.ENRICHED_SELECT} FROM enriched"
