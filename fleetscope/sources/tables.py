"""Tables in a folder, dimension snapshots and CSV files.

A data folder holds one Parquet table per relation (``cars.parquet``,
``car_models.parquet``, ``car_colors.parquet``, ``sensor_messages.parquet``,
``enriched_messages.parquet``). Dimensions are always read with their
declared schema, never with type inference.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope import schemas

DIMENSION_SCHEMAS = {
    "cars": schemas.CARS,
    "car_models": schemas.CAR_MODELS,
    "car_colors": schemas.CAR_COLORS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, with a declared schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


@dataclass
class Dimensions:
    """The car registry and its two lookups."""

    cars: DataFrame
    models: DataFrame
    colors: DataFrame
    _sizes: dict[str, int] | None = field(default=None, repr=False)

    def sizes(self) -> dict[str, int]:
        """Row counts of the three tables and the most rows any lookup key has.

        One Spark job. The profile of the registry (cars with model and color
        names) has at most cars * model_repeats * color_repeats rows, which
        is the bound used to decide whether it may be broadcast.
        """
        if self._sizes is None:
            def repeats(df: DataFrame, key: str, name: str) -> DataFrame:
                per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                return per_key.agg(
                    F.lit(name).alias("table"),
                    F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("repeats"),
                )

            cars = self.cars.agg(
                F.lit("cars").alias("table"), F.count(F.lit(1)).alias("rows"), F.lit(1).cast("long").alias("repeats")
            )
            parts = cars.unionByName(repeats(self.models, "model_id", "car_models")).unionByName(
                repeats(self.colors, "color_id", "car_colors")
            )
            rows = {r["table"]: r for r in parts.collect()}
            self._sizes = {
                "cars": rows["cars"]["rows"],
                "car_models": rows["car_models"]["rows"],
                "car_colors": rows["car_colors"]["rows"],
                "profiles_bound": rows["cars"]["rows"] * rows["car_models"]["repeats"] * rows["car_colors"]["repeats"],
            }
        return self._sizes


def read_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """Read the three dimensions of a data folder with declared schemas."""
    return Dimensions(
        cars=read_table(spark, folder, "cars", schemas.CARS),
        models=read_table(spark, folder, "car_models", schemas.CAR_MODELS),
        colors=read_table(spark, folder, "car_colors", schemas.CAR_COLORS),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread a scan that arrives in fewer splits than the session has cores.

    A Parquet file with a single row group is read by one task, and all the
    decoding after it would run in that task too. Large inputs come in many
    splits and are returned untouched, so this never adds a shuffle to a
    scan that is already parallel. Hashing on ``keys`` (unique record
    positions) keeps the spread deterministic if a task is retried.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) read the scan as planned.
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, *keys)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The readings topic as retained records (Kafka record layout)."""
    records = read_table(spark, folder, "sensor_messages", schemas.TOPIC_RECORD)
    return spread(records, "kafka_partition", "kafka_offset")


def read_enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched topic as lines of text."""
    return spread(read_table(spark, folder, "enriched_messages", schemas.TOPIC_LINE), "value")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of CSV files with a header row and a declared schema.

    The header names the columns for people; the declared schema decides the
    types, so a model name such as ``5`` stays text. Values are kept exactly,
    including leading and trailing spaces.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_csv_snapshot(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the folder at ``path`` with ``df`` as CSV with a header row.

    ``single_file`` funnels the write through one task; use it only for
    small tables such as a lookup.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def dimension_counts(dims: Dimensions) -> DataFrame:
    """Row counts of the three dimensions as (table_name, n_rows), a load check."""
    parts = [
        frame.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, frame in (("cars", dims.cars), ("car_models", dims.models), ("car_colors", dims.colors))
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key``: a repeatable first look."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)
