"""Topics: Kafka, or file-backed stand-ins with the same columns.

A ``Topic`` names where messages live:

- ``Topic.kafka(servers, name)``: a Kafka topic, through Spark's Kafka
  connector (the ``spark-sql-kafka`` package must be on the classpath);
- ``Topic.records(path)``: retained Kafka records kept as Parquet in the
  record layout of ``schemas.TOPIC_RECORD`` (a landed copy of a topic);
- ``Topic.lines(path)``: a folder of JSON lines (``value`` only), written
  and read with Spark's text format.

Readers return fleetscope's column names (``msg_key``, ``value``,
``kafka_partition``, ``kafka_offset``, ``kafka_time``); a lines topic has
``value`` only. File-backed topics have no broker that knows positions:
``read_stream`` finds the first offset of each partition (for JSON lines, the
files that are already there) when a job first starts, and keeps it beside the
checkpoint, so that a restart goes on as begun.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from fleetscope import schemas

KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "value",
    "topic": "topic",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_time",
    "timestampType": "kafka_time_type",
}


#: Where a job starts reading: "earliest", "latest", a time, or first offsets by partition.
Start = str | dt.datetime | Mapping[int, int]


@dataclass(frozen=True)
class Topic:
    kind: str
    location: str
    servers: str | None = None

    @staticmethod
    def kafka(servers: str, name: str) -> Topic:
        return Topic("kafka", name, servers)

    @staticmethod
    def records(path: str) -> Topic:
        return Topic("records", path)

    @staticmethod
    def lines(path: str) -> Topic:
        return Topic("lines", path)

    @staticmethod
    def parquet_lines(path: str) -> Topic:
        """A Parquet table with one ``value`` text column per message."""
        return Topic("parquet_lines", path)


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    Spark's streaming file source rejects a plain file path but accepts a
    glob, which may match a single file or a folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in KAFKA_COLUMNS.items()])


def _kafka_start(name: str, starting: Start) -> dict[str, str]:
    if isinstance(starting, dt.datetime):
        # Partitions without a message since then start with their next one.
        return {
            "startingTimestamp": str(int(starting.timestamp() * 1000)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
    if not isinstance(starting, str):
        starting = json.dumps({name: {str(p): int(o) for p, o in starting.items()}})
    return {"startingOffsets": starting}


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every retained message of a topic as a table (earliest to latest)."""
    if topic.kind == "kafka":
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.location)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
        return _from_kafka(raw)
    if topic.kind == "records":
        return spark.read.schema(schemas.TOPIC_RECORD).parquet(topic.location)
    if topic.kind == "parquet_lines":
        return spark.read.schema(schemas.TOPIC_LINE).parquet(topic.location)
    return spark.read.schema(schemas.TOPIC_LINE).text(topic.location)


def _first_offsets(spark: SparkSession, topic: Topic, starting: Start) -> DataFrame:
    """``kafka_partition`` and ``start_offset``; partitions not listed are read from their start."""
    if starting == "earliest" or isinstance(starting, Mapping):
        rows = [] if isinstance(starting, str) else [(int(p), int(o)) for p, o in starting.items()]
        return spark.createDataFrame(rows, "kafka_partition int, start_offset long")
    after_all = F.max("kafka_offset") + 1
    if isinstance(starting, dt.datetime):
        since = F.min(F.when(F.col("kafka_time") >= F.lit(starting), F.col("kafka_offset")))
        first = F.coalesce(since, after_all)
    elif starting == "latest":
        first = after_all
    else:
        raise ValueError(f"unknown start position {starting!r}")
    return read_batch(spark, topic).groupBy("kafka_partition").agg(first.alias("start_offset"))


def _files_to_skip(spark: SparkSession, topic: Topic, starting: Start) -> DataFrame:
    """The files of a topic of lines that are there already, if a job starts after them."""
    if starting == "earliest":
        return spark.createDataFrame([], "file string")
    if starting != "latest":
        raise ValueError("lines have no offsets or times: start at earliest or latest")
    return read_batch(spark, topic).select(F.col("_metadata.file_path").alias("file")).distinct()


def _kept_start(spark: SparkSession, checkpoint: str, found: Callable[[], DataFrame]) -> DataFrame:
    """What the job's first start found, kept beside its checkpoint."""
    saved = f"{checkpoint}/start"
    try:
        return spark.read.parquet(saved)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    found().write.parquet(saved)
    return spark.read.parquet(saved)


def read_stream(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    starting: Start = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream from ``starting``.

    ``starting`` is "earliest", "latest", a time or a mapping of partition to first
    offset (partitions not named start at their earliest offset). A time stands for
    the first message of each partition that is not older, and all after it. Only a
    job's first start counts: a restart goes on from the checkpoint. Rate
    limits pass through to the source. A Kafka topic is read in at least
    one task per core: Spark splits the offset ranges of busy partitions.
    """
    if topic.kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.location)
            .options(**_kafka_start(topic.location, starting))
            .option("failOnDataLoss", "true")
            .option("minPartitions", str(spark.sparkContext.defaultParallelism))
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return _from_kafka(reader.load())

    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = exact_glob(topic.location)
    if topic.kind == "records":
        stream = reader.schema(schemas.TOPIC_RECORD).parquet(path)
        first = _kept_start(spark, checkpoint, lambda: _first_offsets(spark, topic, starting))
        joined = stream.join(F.broadcast(first), "kafka_partition", "left")
        kept = F.col("start_offset").isNull() | (F.col("kafka_offset") >= F.col("start_offset"))
        return joined.where(kept).select(*stream.columns)
    reader = reader.schema(schemas.TOPIC_LINE)
    stream = reader.text(path) if topic.kind == "lines" else reader.parquet(path)
    skipped = _kept_start(spark, checkpoint, lambda: _files_to_skip(spark, topic, starting))
    if skipped.isEmpty():
        return stream
    files = skipped.withColumn("skipped", F.lit(True))
    named = stream.select("value", F.col("_metadata.file_path").alias("file"))
    return named.join(F.broadcast(files), "file", "left").where("skipped is null").select("value")


def write_batch(values: DataFrame, topic: Topic) -> None:
    """Append a ``value`` column to a topic as keyless messages, in one batch."""
    out = values.select("value")
    if topic.kind == "kafka":
        out.write.format("kafka").option("kafka.bootstrap.servers", topic.servers).option(
            "topic", topic.location
        ).save()
    elif topic.kind == "lines":
        out.write.mode("append").text(topic.location)
    else:
        raise ValueError(f"cannot publish to a {topic.kind} topic")


def stream_writer(values: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """A writer that appends a stream's ``value`` column to a topic, with a checkpoint.

    The file sink commits each micro-batch in its own log, so readers see
    every committed batch exactly once, even after a restart.
    """
    out = values.select("value").writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if topic.kind == "kafka":
        return out.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("topic", topic.location)
    if topic.kind == "lines":
        return out.format("text").option("path", topic.location)
    raise ValueError(f"cannot stream into a {topic.kind} topic")


def start_with_partitions(writer: DataStreamWriter, partitions: int | None) -> StreamingQuery:
    """Start a query with ``partitions`` shuffle partitions (its state partitions).

    A streaming query keeps the shuffle-partition count it first started
    with, in its checkpoint; the session setting is restored right after.
    """
    if partitions is None:
        return writer.start()
    conf = writer._spark.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def run_to_end(
    writer: DataStreamWriter, timeout_seconds: int | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as needed, then stop.

    ``state_partitions`` sets the partition count of a new stateful query.
    There is no time limit unless ``timeout_seconds`` sets one. A failure inside the query is raised here, so a failed job never looks
    like a finished one.
    """
    query = start_with_partitions(writer.trigger(availableNow=True), state_partitions)
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_seconds} s")
    error = query.exception()
    if error is not None:
        raise error
    return query
