"""A stream of ticks that publishes one seeded reading per car per tick.

The tick stream is Spark's ``rate-micro-batch`` source: each micro-batch
carries the next few tick numbers. Each batch's tick numbers (a handful,
bounded by ``ticks_per_batch``) are turned into one reading per car and
appended to the readings topic. Publishing is at least once: a batch
replayed after a failure publishes its readings again, with the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetscope import schemas
from fleetscope.functions import codec, utc
from fleetscope.operators import synthetic
from fleetscope.sources.topics import Topic, write_batch


def tick_stream(spark: SparkSession, ticks_per_batch: int = 1, tick_length: str = "1 second") -> DataFrame:
    """Tick numbers 0, 1, 2, ... arriving ``ticks_per_batch`` per micro-batch."""
    advance_ms = max(1, utc.interval_micros(tick_length) // 1000) * ticks_per_batch
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(ticks_per_batch))
        .option("advanceMillisPerBatch", str(advance_ms))
        .load()
        .select(F.col("value").cast("int").alias("tick"))
    )


def publish_readings(
    ticks: DataFrame,
    car_ids: DataFrame,
    topic: Topic,
    checkpoint: str,
    start: str,
    tick_length: str = "1 second",
    seed: int = 7,
) -> DataStreamWriter:
    """Publish one reading per car for every tick of the stream (``car_ids`` distinct)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        numbers = [row["tick"] for row in batch.select("tick").collect()]
        if not numbers:
            return
        rows = synthetic.readings_for_ticks(car_ids, numbers, start, tick_length, seed)
        write_batch(rows.select(codec.json_value(*schemas.READING_COLUMNS).alias("value")), topic)

    return ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
