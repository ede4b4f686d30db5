"""Declared schemas, one per relation, shared by every reader and writer."""

from pyspark.sql import types as T

# The car registry: one row per car.
CARS = T.StructType(
    [
        T.StructField("car_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("model_id", T.IntegerType()),
        T.StructField("color_id", T.IntegerType()),
    ]
)

# Model lookup. car_model is text even where it looks like a number.
CAR_MODELS = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("car_brand", T.StringType()),
        T.StructField("car_model", T.StringType()),
    ]
)

# Color lookup.
CAR_COLORS = T.StructType(
    [
        T.StructField("color_id", T.IntegerType()),
        T.StructField("color_name", T.StringType()),
    ]
)

# A topic record as Kafka hands it to a consumer, with fleetscope's column names.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_time", T.TimestampType()),
        T.StructField("kafka_time_type", T.IntegerType()),
    ]
)

# A line of a file-backed topic.
TOPIC_LINE = T.StructType([T.StructField("value", T.StringType())])

# A decoded sensor reading.
READING = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("car_id", T.IntegerType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("rpm", T.IntegerType()),
        T.StructField("gear", T.IntegerType()),
    ]
)
READING_COLUMNS = [f.name for f in READING.fields]

# An enriched reading, as produced by the enrichment job.
ENRICHED = T.StructType(
    READING.fields
    + [
        T.StructField("expected_gear", T.IntegerType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("color_name", T.StringType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

# An enriched reading as decoded from a topic line: ids on the wire are 32-bit.
ENRICHED_WIRE = T.StructType(
    [
        T.StructField(f.name, T.IntegerType() if f.name == "driver_id" else f.dataType)
        for f in ENRICHED.fields
    ]
)
