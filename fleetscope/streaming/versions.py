"""Tables that streaming jobs rewrite with each micro-batch, one version at a time.

A version counts only once it is listed as complete, so readers never see one that
is still being written, and a version written again after a failure replaces itself.
Versions are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if its folder does not exist. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The number of the newest complete version (below ``before`` if given)."""
    complete = read_if_there(spark, f"{table}/complete")
    if complete is None:
        return None
    if before is not None:
        complete = complete.where(F.col("version") < before)
    return complete.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, table: str, version: int | None) -> DataFrame | None:
    return None if version is None else spark.read.parquet(f"{table}/rows/version={version}")


def write_version(rows: DataFrame, table: str, version: int) -> None:
    """Write a whole version of the table, then list it as complete."""
    rows.write.mode("overwrite").parquet(f"{table}/rows/version={version}")
    spark = rows.sparkSession
    listed = spark.createDataFrame([(version,)], "version long")
    listed.coalesce(1).write.mode("append").parquet(f"{table}/complete")
