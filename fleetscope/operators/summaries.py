"""Summaries of enriched readings that aggregate before the registry join.

A registry that may be broadcast is joined at once, without moving a reading. With
a larger one, a summary by brand, color or driver does not need its readings
enriched one by one: they are first aggregated per car, and only those few rows meet
the registry. The readings are therefore never shuffled for the join, and a car that
sends a third of all messages costs one row a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.enrich import car_profiles
from fleetscope.operators.joins import BROADCAST_MAX_ROWS, lookup_join
from fleetscope.sources.tables import Dimensions

#: How partial results are combined, by the first part of their name.
COMBINE = {"n": F.sum, "max": F.max, "first": F.min}


def per_car(
    readings: DataFrame, dims: Dimensions, by: Sequence[str], aggregates: Sequence[Column], **join_options
) -> DataFrame:
    """Aggregates per car and the columns ``by`` of the readings, with the car's profile.

    Readings of cars without a full profile are dropped, as in the enrichment.
    """
    partial = readings.where(F.col("car_id").isNotNull()).groupBy("car_id", *by).agg(*aggregates)
    join_options.setdefault("dim_rows", dims.sizes()["profiles_bound"])
    return lookup_join(partial, car_profiles(dims), "car_id", split_hot_keys=False, **join_options)


def summarise(
    readings: DataFrame,
    dims: Dimensions,
    by: Sequence[str],
    aggregates: Sequence[Column],
    over_cars: Sequence[Column] = (),
    **join_options,
) -> DataFrame:
    """``aggregates`` per group, where ``by`` names columns of readings or profiles.

    The aggregates' names say how they combine: ``n_`` counts are added up,
    ``max_`` and ``first_`` keep the largest and the earliest. ``over_cars`` are
    further aggregates over the cars' rows, such as a distinct count of cars.
    """
    rows = join_options.setdefault("dim_rows", dims.sizes()["profiles_bound"])
    if rows <= join_options.get("broadcast_max_rows", BROADCAST_MAX_ROWS):
        joined = lookup_join(readings, car_profiles(dims), "car_id", **join_options)
        return joined.groupBy(*by).agg(*aggregates, *over_cars)
    own = [c for c in by if c in readings.columns and c != "car_id"]
    cars = per_car(readings, dims, own, aggregates, **join_options)
    known = {"car_id", *own, "driver_id", "brand_name", "model_name", "color_name"}
    names = [c for c in cars.columns if c not in known]
    combined = [COMBINE[name.split("_")[0]](name).alias(name) for name in names]
    return cars.groupBy(*by).agg(*combined, *over_cars)
