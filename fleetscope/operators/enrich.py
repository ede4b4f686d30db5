"""Decoding and enrichment: from topic records to enriched readings.

The enrichment attaches to each reading its car's driver, brand, model and
color. The three lookups are inner joins: a reading of an unknown or null
car, of a car whose model is not listed, or of a car without a known color
gives no row. Repeated messages give repeated rows.

The registry is resolved first (cars with their model and color, a table
that is small next to the readings), so the readings take part in one join
instead of three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions import codec, rules
from fleetscope.operators.joins import lookup_join
from fleetscope.sources.tables import Dimensions


def decode_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each topic record into the six reading fields.

    One row per record, malformed ones included (all fields null). ``keep``
    names record columns to carry along, such as the Kafka position.
    """
    parsed = messages.select(*keep, F.inline(F.array(codec.raw_reading(F.col("value")))))
    return parsed.withColumn("event_time", codec.typed_event_time())


def decode_enriched(
    lines: DataFrame, strict_expected_gear: bool = False, keep: tuple[str, ...] = (), long_driver_id: bool = False
) -> DataFrame:
    """Decode each enriched-topic line into the eleven enriched fields.

    ``expected_gear`` written as 4 or 4.0 gives 4, unless
    ``strict_expected_gear`` asks for JSON integers only. ``long_driver_id``
    reads driver_id as a 64-bit integer (for topics fleetscope writes).
    """
    raw = codec.raw_enriched(F.col("value"), strict_expected_gear, long_driver_id)
    parsed = lines.select(*keep, F.inline(F.array(raw)))
    parsed = parsed.withColumn("event_time", codec.typed_event_time())
    if not strict_expected_gear:
        parsed = parsed.withColumn("expected_gear", codec.typed_expected_gear())
    return parsed


def with_expected_gear(readings: DataFrame) -> DataFrame:
    return readings.withColumn("expected_gear", rules.expected_gear(F.col("speed")))


def join_cars(readings: DataFrame, cars: DataFrame, **join_options) -> DataFrame:
    """Attach driver_id, model_id and color_id of each reading's car."""
    return lookup_join(readings, cars, "car_id", **join_options)


def join_models(with_cars: DataFrame, models: DataFrame, **join_options) -> DataFrame:
    """Attach car_brand and car_model; rows of unlisted models are dropped."""
    return lookup_join(with_cars, models, "model_id", **join_options)


def join_colors(with_models: DataFrame, colors: DataFrame, **join_options) -> DataFrame:
    """Attach color_name; rows with a null or unknown color_id are dropped."""
    return lookup_join(with_models, colors, "color_id", **join_options)


def car_profiles(dims: Dimensions) -> DataFrame:
    """Each registered car with its driver, brand, model and color names.

    Inner lookups: a car whose model or color cannot be resolved has no
    profile, so its readings are dropped by the enrichment.
    """
    sizes = dims.sizes()
    with_models = join_models(dims.cars, dims.models, dim_rows=sizes["car_models"])
    resolved = join_colors(with_models, dims.colors, dim_rows=sizes["car_colors"])
    return resolved.select(
        "car_id",
        "driver_id",
        F.col("car_brand").alias("brand_name"),
        F.col("car_model").alias("model_name"),
        "color_name",
    )


def enrich(readings: DataFrame, dims: Dimensions, **join_options) -> DataFrame:
    """Decoded readings to enriched readings (plus any extra reading columns).

    The eleven enriched columns come first, in their fixed order; columns
    the readings carry beyond the six reading fields follow.
    """
    extra = [c for c in readings.columns if c not in schemas.READING_COLUMNS]
    join_options.setdefault("dim_rows", dims.sizes()["profiles_bound"])
    joined = lookup_join(with_expected_gear(readings), car_profiles(dims), "car_id", **join_options)
    return joined.select(*schemas.ENRICHED_COLUMNS, *extra)
