"""Load-test data: a seeded fleet and its sensor readings, published to a topic."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions import codec
from fleetscope.operators import enrich as E
from fleetscope.operators import synthetic
from fleetscope.session import run_folder
from fleetscope.sources import tables
from fleetscope.sources.topics import Topic, read_batch, write_batch

DEFAULT_START = "2026-03-01 00:00:00"
# Readings per file written by one publish.
ROWS_PER_PUBLISH_FILE = 1_000_000


def generate_fleet(spark: SparkSession, models: DataFrame, colors: DataFrame, n: int, seed: int, output: str) -> DataFrame:
    """Draw ``n`` cars, replace the CSV snapshot at ``output``, report and show them.

    Returns the snapshot as read back with the declared schema.
    """
    fleet = synthetic.cars(spark, n, seed, models, colors)
    tables.write_csv_snapshot(fleet, output)
    snapshot = tables.read_csv(spark, output, schemas.CARS)
    print(f"cars written: {snapshot.count()}")
    tables.preview(snapshot, "car_id", 10).show(truncate=False)
    return snapshot


def fleet_generation(spark: SparkSession, folder: str, n: int = 20, seed: int = 7) -> DataFrame:
    """A fleet of ``n`` cars drawn from the folder's lookups and saved as the cars snapshot."""
    dims = tables.read_dimensions(spark, folder)
    return generate_fleet(spark, dims.models, dims.colors, n, seed, f"{run_folder(spark, 'fleet')}/cars")


def publish_readings(
    spark: SparkSession, cars: DataFrame, topic: Topic, ticks: int, start: str, seed: int, tick_length: str = "1 second"
) -> None:
    """One reading per car per tick, published as keyless JSON messages, one publish per tick.

    The distinct car ids are computed once and kept, in one partition per core or
    more; each publish is then a narrow job on all cores that writes one file per
    partition.
    """
    distinct_ids = cars.select("car_id").distinct()
    n_cars = distinct_ids.count()
    cores = spark.sparkContext.defaultParallelism
    parts = max(1, min(cores, n_cars), -(-n_cars // ROWS_PER_PUBLISH_FILE))
    car_ids = distinct_ids.repartition(parts, "car_id").persist(StorageLevel.MEMORY_AND_DISK)
    car_ids.count()
    for tick in range(ticks):
        rows = synthetic.readings_for_ticks(car_ids, [tick], start, tick_length, seed)
        write_batch(rows.select(codec.json_value(*schemas.READING_COLUMNS).alias("value")), topic)
    car_ids.unpersist()


def sensor_data_generation(
    spark: SparkSession, folder: str, ticks: int = 120, seed: int = 7, start: str = DEFAULT_START
) -> DataFrame:
    """Readings for every car of the folder's registry, published tick by tick, then decoded."""
    topic = Topic.lines(f"{run_folder(spark, 'sensor_data')}/readings")
    publish_readings(spark, tables.read_dimensions(spark, folder).cars, topic, ticks, start, seed)
    decoded = E.decode_readings(read_batch(spark, topic))
    return decoded.withColumn("car_id", F.col("car_id").cast("long"))


def synthetic_cars(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 7) -> DataFrame:
    """A large seeded fleet for load tests, keyed to the folder's lookups."""
    dims = tables.read_dimensions(spark, folder)
    return synthetic.cars(spark, n, seed, dims.models, dims.colors)


def synthetic_readings(
    spark: SparkSession,
    folder: str,
    ticks: int = 120,
    tick_length: str = "1 second",
    start: str = DEFAULT_START,
    seed: int = 7,
) -> DataFrame:
    """Seeded readings, one per car of the folder's registry and tick."""
    return synthetic.readings(tables.read_dimensions(spark, folder).cars, ticks, start, tick_length, seed)
