"""Registry checks and fleet summaries over the car tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.joins import lookup_join
from fleetscope.sources.tables import Dimensions


def _resolved(dims: Dimensions) -> DataFrame:
    """Cars with their model and color looked up, unknown ones kept as null."""
    models = dims.models.select("model_id", "car_brand", "car_model", F.lit(True).alias("has_model"))
    colors = dims.colors.select("color_id", "color_name", F.lit(True).alias("has_color"))
    sizes = dims.sizes()
    with_models = lookup_join(dims.cars, models, "model_id", "left", dim_rows=sizes["car_models"])
    return lookup_join(with_models, colors, "color_id", "left", dim_rows=sizes["car_colors"])


def composition(dims: Dimensions) -> DataFrame:
    """Cars and distinct drivers per brand, model and color, unresolved ones as null."""
    return (
        _resolved(dims)
        .groupBy(
            F.col("car_brand").alias("brand_name"),
            F.col("car_model").alias("model_name"),
            "color_name",
        )
        .agg(F.count(F.lit(1)).alias("n_cars"), F.count_distinct("driver_id").alias("n_drivers"))
    )


def driver_fleet_sizes(cars: DataFrame) -> DataFrame:
    """Cars per driver (null for unassigned cars) and the smallest car_id."""
    return cars.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n_cars"), F.min("car_id").alias("min_car_id"))


def integrity_problems(dims: Dimensions) -> DataFrame:
    """Cars whose readings would vanish in enrichment, with the first problem found.

    The lookups are checked for existence on their distinct keys, so each
    registry row is reported at most once.
    """
    sizes = dims.sizes()
    model_keys = dims.models.select("model_id").distinct().withColumn("has_model", F.lit(True))
    color_keys = dims.colors.select("color_id").distinct().withColumn("has_color", F.lit(True))
    checked = lookup_join(dims.cars, model_keys, "model_id", "left", dim_rows=sizes["car_models"])
    checked = lookup_join(checked, color_keys, "color_id", "left", dim_rows=sizes["car_colors"])
    problem = (
        F.when(F.col("has_model").isNull(), F.lit("unknown_model"))
        .when(F.col("color_id").isNull(), F.lit("no_color"))
        .when(F.col("has_color").isNull(), F.lit("unknown_color"))
    )
    return checked.select("car_id", "model_id", "color_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )
