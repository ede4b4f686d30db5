"""Cars that stop sending, and when they come back, told while it happens.

Between micro-batches only one row for each car is kept: when it was last seen, and
whether its silence has been told. A batch is first reduced to the first and last
message of each car and time span, so that a busy car costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetscope.functions import utc
from fleetscope.operators import enrich as E
from fleetscope.sources.topics import Start, Topic, read_stream
from fleetscope.streaming.versions import newest_version, read_version, write_version

CHANGES = "car_id int, change string, changed_at timestamp, last_seen timestamp"


def changes_of(spans: DataFrame, now: int, silence: int) -> tuple[DataFrame, DataFrame]:
    """Changes that ``spans`` of signs of life show by ``now``, and each car's row to keep.

    ``spans`` has ``car_id``, ``first`` and ``last`` in microseconds, and ``told``,
    true where the silence after ``last`` has been reported. Within a span no two
    messages are more than ``silence`` apart.
    """
    earlier = Window.partitionBy("car_id").orderBy("first", "last")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max(F.struct("last", "told")).over(before)
    rows = spans.withColumn("seen", seen).withColumn("next", F.lead("first").over(earlier))
    returned = rows.where(F.col("first") - F.col("seen.last") > silence)
    newest = spans.groupBy("car_id").agg(F.max(F.struct("last", "told")).alias("seen")).select("car_id", "seen")
    overdue = newest.where(~F.col("seen.told") & (now - F.col("seen.last") > silence))

    def told(cars: DataFrame, change: str, at) -> DataFrame:
        return cars.select(
            "car_id",
            F.lit(change).alias("change"),
            F.timestamp_micros(at).alias("changed_at"),
            F.timestamp_micros("seen.last").alias("last_seen"),
        )

    end = F.col("seen.last") + silence
    changes = told(returned.where(~F.col("seen.told")), "silent", end)
    changes = changes.unionByName(told(returned, "returned", F.col("first"))).unionByName(told(overdue, "silent", end))
    silent = F.col("seen.told") | (now - F.col("seen.last") > silence)
    return changes, newest.select("car_id", F.col("seen.last").alias("last"), silent.alias("told"))


def silence_job(
    spark: SparkSession,
    source: Topic,
    path: str,
    silence: str = "24 hours",
    starting: Start = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Readings topic to ``path/changes``: cars that fell silent or returned, each change once.

    A car is silent when nothing came from it for longer than ``silence``, by the
    arrival times of the topic, which must come in order. ``path`` also holds the
    state and the checkpoint.
    """
    records = read_stream(spark, source, path, starting, max_files_per_trigger, max_offsets_per_trigger)
    seen = E.decode_readings(records, keep=("kafka_time",)).select("car_id", F.unix_micros("kafka_time").alias("at"))
    limit = utc.interval_micros(silence)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        span = batch.groupBy("car_id", F.floor(F.col("at") / limit).alias("span"))
        # Messages without a car still tell how late it is.
        spans = span.agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("span").checkpoint()
        table = f"{path}/seen"
        kept = read_version(session, table, newest_version(session, table, before=batch_id))
        if kept is not None:
            kept = kept.select("car_id", F.col("last").alias("first"), "last", "told")
        every = spans.withColumn("told", F.lit(False))
        every = every if kept is None else every.unionByName(kept)
        now = every.agg(F.max("last")).first()[0] or 0
        changes, state = changes_of(every.where("car_id is not null"), now, limit)
        changes.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")
        clock = session.createDataFrame([(None, now, False)], "car_id int, last long, told boolean")
        write_version(state.unionByName(clock), table, batch_id)

    return seen.writeStream.option("checkpointLocation", f"{path}/query").foreachBatch(merge)
