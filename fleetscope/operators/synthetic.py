"""Seeded load-test tables: a fleet of cars and their sensor readings.

Every value is a hash of the seed and the row's own coordinates (its index,
car and tick), so the rows depend only on the inputs and never on how Spark
splits the work. Rows come from ``spark.range`` and ``explode``; nothing is
built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions import utc
from fleetscope.operators.joins import lookup_join

# Car ids are 7-digit numbers. Multiplying the row index by a constant that
# shares no factor with 9,000,000 and reducing modulo 9,000,000 is a
# bijection, so ids never collide for n up to 9,000,000.
CAR_ID_BASE = 1_000_000
CAR_ID_SPAN = 9_000_000
CAR_ID_STEP = 5_562_307
DRIVER_ID_BASE = 100_000_000
DRIVER_ID_SPAN = 900_000_000

# Value ranges of a generated reading (inclusive).
SPEED_MAX = 200
RPM_MAX = 8000
GEAR_MAX = 7


def draw(seed: int, *parts, modulus: int) -> Column:
    """A uniform integer in [0, modulus) from a hash of the seed and ``parts``."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(modulus))


def _indexed(lookup: DataFrame, key: str) -> tuple[DataFrame, int]:
    """A small lookup numbered 0..m-1 by key, and m."""
    numbered = lookup.select(key).distinct().withColumn("__i", F.row_number().over(Window.orderBy(key)) - 1)
    return numbered, numbered.count()


def cars(
    spark: SparkSession, n: int, seed: int, models: DataFrame, colors: DataFrame, partitions: int | None = None
) -> DataFrame:
    """``n`` cars with distinct 7-digit ids and model and color keys drawn from the lookups.

    ``partitions`` sets how many tasks draw them; the rows do not depend on it.
    """
    if n > CAR_ID_SPAN:
        raise ValueError(f"at most {CAR_ID_SPAN} distinct 7-digit car ids exist; asked for {n}")
    model_index, n_models = _indexed(models, "model_id")
    color_index, n_colors = _indexed(colors, "color_id")
    offset = seed % CAR_ID_SPAN
    base = spark.range(0, n, 1, partitions).select(
        (F.lit(CAR_ID_BASE) + F.pmod(F.col("id") * CAR_ID_STEP + offset, F.lit(CAR_ID_SPAN))).alias("car_id"),
        (F.lit(DRIVER_ID_BASE) + draw(seed, F.col("id"), F.lit("driver"), modulus=DRIVER_ID_SPAN)).alias("driver_id"),
        draw(seed, F.col("id"), F.lit("model"), modulus=n_models).alias("__model_i"),
        draw(seed, F.col("id"), F.lit("color"), modulus=n_colors).alias("__color_i"),
    )
    models_by_index = model_index.withColumnRenamed("__i", "__model_i")
    colors_by_index = color_index.withColumnRenamed("__i", "__color_i")
    with_model = lookup_join(base, models_by_index, "__model_i", dim_rows=n_models)
    with_color = lookup_join(with_model, colors_by_index, "__color_i", dim_rows=n_colors)
    return with_color.select(
        F.col("car_id").cast("long"),
        F.col("driver_id").cast("long"),
        F.col("model_id").cast("int"),
        F.col("color_id").cast("int"),
    )


def _uuid_text(seed: int, *parts) -> Column:
    """A UUID-shaped lower-case hex id from an MD5 of the seed and ``parts``."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def readings_for_ticks(car_ids: DataFrame, ticks: list[int], start: str, tick_length: str, seed: int) -> DataFrame:
    """One reading per car of ``car_ids`` (distinct ids) for each of a few tick numbers.

    Used for one publish at a time, so the caller keeps the distinct ids
    (persisted) instead of recomputing them for every tick.
    """
    expanded = car_ids.select("car_id", F.array(*[F.lit(int(t)) for t in ticks]).alias("ticks"))
    return readings_over(expanded, start, utc.interval_micros(tick_length), seed)


def readings(car_ids: DataFrame, n_ticks: int, start: str, tick_length: str, seed: int) -> DataFrame:
    """One reading per distinct car and tick 0..n_ticks-1."""
    tick_us = utc.interval_micros(tick_length)
    expanded = car_ids.select("car_id").distinct().select(
        "car_id", F.sequence(F.lit(0), F.lit(n_ticks - 1)).alias("ticks")
    )
    return readings_over(expanded, start, tick_us, seed)


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of an ISO time without zone, read as UTC."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def readings_over(expanded: DataFrame, start: str, tick_us: int, seed: int) -> DataFrame:
    start_us = F.lit(utc_micros(start))
    rows = expanded.select(F.col("car_id").cast("long").alias("car_id"), F.explode("ticks").alias("tick"))
    car, tick = F.col("car_id"), F.col("tick").cast("int")
    return rows.select(
        _uuid_text(seed, car, tick).alias("event_id"),
        F.timestamp_micros(start_us + tick.cast("long") * F.lit(tick_us)).alias("event_time"),
        car.alias("car_id"),
        draw(seed, car, tick, F.lit("speed"), modulus=SPEED_MAX + 1).cast("int").alias("speed"),
        draw(seed, car, tick, F.lit("rpm"), modulus=RPM_MAX + 1).cast("int").alias("rpm"),
        (F.lit(1) + draw(seed, car, tick, F.lit("gear"), modulus=GEAR_MAX)).cast("int").alias("gear"),
    )
