"""As-of join: each fact with the record of its key that held at that time.

A window over a key's whole history would put one busy car's facts in one task.
Time is therefore cut into buckets. Only the last record of each key and bucket is
carried over to later buckets, in a window with one row for each bucket; every
bucket then starts with the record carried into it and is worked on by itself. The
answer does not depend on the bucket's size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import utc

_AT, _BUCKET, _RANK = "__at", "__bucket", "__rank"


def as_of(
    facts: DataFrame,
    records: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    bucket: str = "10 minutes",
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``facts`` with ``record``: the latest of the key's ``records`` not after the fact's time.

    ``record`` is a struct of ``time`` and ``values``, null where there is none.
    Of several records of one key and time, the greatest ``values`` count, null
    being lowest. Facts and records need a ``key`` and a ``time``; those without are
    dropped. ``materialize`` (such as ``DataFrame.checkpoint``) keeps the facts,
    which are read twice, from being computed twice.
    """
    width = F.lit(utc.interval_micros(bucket))
    at = F.unix_micros(time)

    def placed(rows: DataFrame, *columns) -> DataFrame:
        rows = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        return rows.select(F.col(key).alias("__key"), at.alias(_AT), F.floor(at / width).alias(_BUCKET), *columns)

    left = placed(facts, F.struct(*facts.columns).alias("__fact"))
    left = materialize(left) if materialize else left
    right = placed(records, F.struct(time, *values).alias("record"))
    right = right.groupBy("__key", _AT, _BUCKET).agg(F.max("record").alias("record"))

    # One row for each key and bucket with facts or records.
    used = left.select("__key", _BUCKET).distinct().withColumn("__used", F.lit(True))
    last = right.groupBy("__key", _BUCKET).agg(F.max("record").alias("record"))
    steps = used.unionByName(last, allowMissingColumns=True).groupBy("__key", _BUCKET)
    steps = steps.agg(F.max("__used").alias("__used"), F.max("record").alias("record"))
    before = Window.partitionBy("__key").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.withColumn("record", F.last("record", ignorenulls=True).over(before))
    carried = carried.where(F.col("__used") & F.col("record").isNotNull()).drop("__used")

    rows = (
        left.withColumn(_RANK, F.lit(2))
        .unionByName(right.withColumn(_RANK, F.lit(1)), allowMissingColumns=True)
        .unionByName(
            carried.withColumns({_AT: F.col(_BUCKET) * width, _RANK: F.lit(0)}), allowMissingColumns=True
        )
    )
    so_far = Window.partitionBy("__key", _BUCKET).orderBy(_AT, _RANK).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("record", F.last("record", ignorenulls=True).over(so_far))
    return found.where(F.col(_RANK) == 2).select("__fact.*", "record")
