"""Data-quality checks on the readings topic.

Validation gives every message a status and the first reason it fails.
The other checks find repeated event ids, late arrivals, wrong device clocks
and cars missing from the registry. All are scans plus grouped aggregations
(partially aggregated before any shuffle); none collects rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions import codec, utc
from fleetscope.operators.enrich import car_profiles
from fleetscope.operators.joins import lookup_join
from fleetscope.sources.tables import Dimensions

REJECT_REASONS = ("null_value", "not_json_object", "missing_field", "bad_type", "out_of_range")

# Plausible ranges of a good reading (inclusive).
SPEED_RANGE = (0, 200)
RPM_RANGE = (0, 8000)
GEAR_RANGE = (1, 7)


def _any(columns: list[Column]) -> Column:
    out = columns[0]
    for c in columns[1:]:
        out = out | c
    return out


def validate(messages: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Each record with its decoded fields, ``status`` and first failing ``reason``.

    A good message is parsed once. Only an object with unread fields is looked
    at again, to tell missing fields from those of a wrong type.
    """
    typed_reading = F.struct(codec.raw_reading(F.col("value")).alias("typed"))
    parsed = messages.select(*keep, "value", F.inline(F.array(typed_reading)))
    typed = {c: F.col(f"typed.{c}") for c in schemas.READING_COLUMNS}
    missing = _any([c.isNull() for c in typed.values()]) & codec.lacks_field(F.col("value"))
    typed["event_time"] = codec.parse_event_time(F.col("typed.event_time"))
    bad_type = _any([typed[c].isNull() for c in schemas.READING_COLUMNS])
    out_of_range = (
        ~typed["speed"].between(*SPEED_RANGE) | ~typed["rpm"].between(*RPM_RANGE) | ~typed["gear"].between(*GEAR_RANGE)
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("typed").isNull(), F.lit("not_json_object"))
        .when(missing, F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
        .when(out_of_range, F.lit("out_of_range"))
    )
    return parsed.select(
        *keep,
        "value",
        *[typed[c].alias(c) for c in schemas.READING_COLUMNS],
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def with_car_problem(decoded: DataFrame, dims: Dimensions) -> DataFrame:
    """Readings with ``car_problem``, why the enrichment drops them, else null.

    It is no_car, unknown_model or no_color. The registry is classified once per
    car; the readings then need a single left lookup on car_id.
    """
    sizes = dims.sizes()
    resolved = car_profiles(dims).select("car_id", F.lit(True).alias("resolved"))
    models = dims.models.select("model_id", F.lit(True).alias("has_model"))
    cars = lookup_join(dims.cars, models, "model_id", "left", dim_rows=sizes["car_models"])
    cars = lookup_join(cars, resolved, "car_id", "left", dim_rows=sizes["profiles_bound"])
    # One row per car id, even if the registry lists an id twice: a reading
    # is enriched when any of its car's rows resolves.
    per_car = cars.groupBy("car_id").agg(
        F.max(F.col("resolved").isNotNull()).alias("any_resolved"),
        F.min(F.col("has_model").isNotNull()).alias("all_models_known"),
    )
    car_reason = (
        F.when(F.col("any_resolved"), F.lit(None).cast("string"))
        .when(~F.col("all_models_known"), F.lit("unknown_model"))
        .otherwise(F.lit("no_color"))
    )
    per_car = per_car.select("car_id", F.lit(True).alias("known"), car_reason.alias("car_reason"))
    joined = lookup_join(decoded, per_car, "car_id", "left", dim_rows=sizes["cars"])
    problem = F.when(F.col("known").isNull(), F.lit("no_car")).otherwise(F.col("car_reason"))
    return joined.select(*decoded.columns, problem.alias("car_problem"))


def unmatched(decoded: DataFrame, dims: Dimensions) -> DataFrame:
    """Readings the enrichment drops, with why: no_car, unknown_model or no_color."""
    problems = with_car_problem(decoded, dims).where("car_problem is not null")
    return problems.select("kafka_partition", "kafka_offset", "car_id", F.col("car_problem").alias("reason"))


def with_outcome(messages: DataFrame, dims: Dimensions) -> DataFrame:
    """Every message with its fields, raw ``value``, ``outcome`` and ``reason``.

    The outcome is the first that applies: rejected by validation, repeat of an
    event id that an earlier valid message carries, unmatched with the registry, or
    loaded. Repeats are found by a partial aggregate per id and then told by their
    unique position, so one id with a large share of the messages meets in no task.
    """
    position = ["kafka_partition", "kafka_offset"]
    checked = with_car_problem(validate(messages, keep=(*position, "kafka_time")), dims)
    valid = checked.where("status = 'valid'")
    firsts = valid.groupBy("event_id").agg(F.min(F.struct("kafka_time", *position)).alias("first"))
    firsts = firsts.select(*[F.col(f"first.{c}").alias(c) for c in position], F.lit(True).alias("is_first"))
    outcome = (
        F.when(F.col("status") == "rejected", "rejected")
        .when(F.col("is_first").isNull(), "repeat")
        .when(F.col("car_problem").isNotNull(), "unmatched")
        .otherwise("loaded")
    )
    told = checked.join(firsts, position, "left").withColumn("outcome", outcome)
    reason = F.when(F.col("outcome") == "rejected", F.col("reason")).when(
        F.col("outcome") == "unmatched", F.col("car_problem")
    )
    return told.withColumn("reason", reason).drop("status", "car_problem", "is_first")


def duplicate_event_ids(decoded: DataFrame) -> DataFrame:
    """Event ids carried by two or more messages, with copies, variants and arrival span.

    Two grouped aggregations, per distinct reading and then per id, both
    partially aggregated before their shuffle: a reused id that carries a
    large share of all messages still costs one row per task, and the
    distinct count needs no row expansion.
    """
    reading = F.struct(*schemas.READING_COLUMNS).alias("__reading")
    per_variant = (
        decoded.where(F.col("event_id").isNotNull())
        .groupBy("event_id", reading)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("kafka_time").alias("first_kafka_time"),
            F.max("kafka_time").alias("last_kafka_time"),
        )
    )
    return (
        per_variant.groupBy("event_id")
        .agg(
            F.sum("n").cast("long").alias("n_messages"),
            F.count(F.lit(1)).alias("n_variants"),
            F.min("first_kafka_time").alias("first_kafka_time"),
            F.max("last_kafka_time").alias("last_kafka_time"),
        )
        .where(F.col("n_messages") >= 2)
    )


def first_copies(decoded: DataFrame) -> DataFrame:
    """One reading per event id: the copy that reached the topic first.

    Earliest kafka_time, then smallest partition, then smallest offset. The
    minimum of a struct led by those keys is a partial aggregate, so repeats
    are reduced before the shuffle.
    """
    order = ["kafka_time", "kafka_partition", "kafka_offset"]
    rest = [c for c in schemas.READING_COLUMNS if c != "event_id"]
    first = F.min(F.struct(*order, *rest)).alias("first")
    return (
        decoded.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(first)
        .select(
            "event_id",
            *[F.col(f"first.{c}").alias(c) for c in rest],
            *[F.col(f"first.{c}").alias(c) for c in ("kafka_partition", "kafka_offset", "kafka_time")],
        )
    )


def late(decoded: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Messages that arrived more than ``lateness`` after their event_time."""
    limit = utc.interval_micros(lateness)
    delay = F.unix_micros("kafka_time") - F.unix_micros("event_time")
    return decoded.where(F.col("event_time").isNotNull() & (delay > F.lit(limit))).select(
        "kafka_partition",
        "kafka_offset",
        "event_id",
        "car_id",
        "event_time",
        "kafka_time",
        utc.seconds_between(F.col("kafka_time"), F.col("event_time")).alias("delay_seconds"),
    )


def clock_skew(decoded: DataFrame, ahead: str = "1 minute", behind: str = "30 days") -> DataFrame:
    """Messages stamped more than ``ahead`` after arrival or ``behind`` before it."""
    skew = F.unix_micros("event_time") - F.unix_micros("kafka_time")
    wrong = (skew > F.lit(utc.interval_micros(ahead))) | (skew < F.lit(-utc.interval_micros(behind)))
    return decoded.where(F.col("event_time").isNotNull() & wrong).select(
        "kafka_partition",
        "kafka_offset",
        "event_id",
        "car_id",
        "event_time",
        "kafka_time",
        utc.seconds_between(F.col("event_time"), F.col("kafka_time")).alias("skew_seconds"),
    )


def unregistered(decoded: DataFrame, cars: DataFrame) -> DataFrame:
    """Car ids that send readings but are not in the registry.

    Aggregates per car id first, so the anti-join sees one row per id
    instead of one per message.
    """
    per_car = (
        decoded.where(F.col("car_id").isNotNull())
        .groupBy("car_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.max("kafka_time").alias("last_kafka_time"),
        )
    )
    return lookup_join(per_car, cars.select("car_id"), "car_id", "left_anti")


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range and gaps, arrival span, nulls, keys."""
    return (
        messages.groupBy("kafka_partition")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("kafka_offset").alias("min_offset"),
            F.max("kafka_offset").alias("max_offset"),
            F.min("kafka_time").alias("first_kafka_time"),
            F.max("kafka_time").alias("last_kafka_time"),
            F.count_if(F.col("value").isNull()).alias("n_null_values"),
            F.count_if(F.col("msg_key").isNotNull()).alias("n_keyed"),
        )
        .select(
            "kafka_partition",
            "n_messages",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("n_offset_gaps"),
            "first_kafka_time",
            "last_kafka_time",
            "n_null_values",
            "n_keyed",
        )
    )


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Messages, bytes, distinct cars and malformed messages per UTC hour of arrival."""
    decoded = messages.select(
        "kafka_time",
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("n_bytes"),
        F.inline(F.array(codec.raw_reading(F.col("value")))),
    ).withColumn("event_time", codec.typed_event_time())
    all_null = ~_any([F.col(c).isNotNull() for c in schemas.READING_COLUMNS])
    return decoded.groupBy(utc.utc_hour_start(F.col("kafka_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("n_bytes").cast("long").alias("n_bytes"),
        F.count_distinct("car_id").alias("n_cars"),
        F.count_if(all_null).alias("n_malformed"),
    )


def delay_percentiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile arrival delay per UTC day."""
    delay = utc.seconds_between(F.col("kafka_time"), F.col("event_time"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        decoded.where(F.col("event_time").isNotNull())
        .groupBy(utc.utc_date(F.col("kafka_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
        .select(
            "day",
            "n_messages",
            F.col("q")[0].alias("p50_delay_s"),
            F.col("q")[1].alias("p95_delay_s"),
            F.col("q")[2].alias("p99_delay_s"),
        )
    )


def heavy_senders(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Cars sending at least ``share`` of all readings with a car id (exact counts).

    One grouped count per car; the total is the sum of those counts, taken
    as a scalar subquery over the same aggregate.
    """
    per_car = decoded.where(F.col("car_id").isNotNull()).groupBy("car_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = per_car.agg(F.sum("est_count")).scalar()
    return per_car.where(F.col("est_count") >= F.lit(share) * total)


def latest_state(decoded: DataFrame) -> DataFrame:
    """The latest reading of every reporting car, and its number of readings.

    Latest means greatest event_time, then kafka_time, partition and offset;
    the maximum of a struct in that order is a partial aggregate.
    """
    order = ["event_time", "kafka_time", "kafka_partition", "kafka_offset"]
    last = F.max(F.struct(*order, "speed", "rpm", "gear")).alias("last")
    return (
        decoded.where(F.col("car_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("car_id")
        .agg(last, F.count(F.lit(1)).alias("n_readings"))
        .select(
            "car_id",
            F.col("last.event_time").alias("last_event_time"),
            F.col("last.speed").alias("last_speed"),
            F.col("last.rpm").alias("last_rpm"),
            F.col("last.gear").alias("last_gear"),
            "n_readings",
        )
    )


def silent(decoded: DataFrame, cars: DataFrame, as_of: Column, window: str = "24 hours") -> DataFrame:
    """Registered cars with no reading in (as_of - window, as_of], with their last reading."""
    start = F.unix_micros(as_of) - F.lit(utc.interval_micros(window))
    t = F.unix_micros("event_time")
    per_car = (
        decoded.where(F.col("car_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("car_id")
        .agg(
            F.max(F.when(F.col("event_time") <= as_of, F.col("event_time"))).alias("last_event_time"),
            F.count_if((t > start) & (F.col("event_time") <= as_of)).alias("n_recent"),
        )
    )
    joined = lookup_join(cars.select("car_id", "driver_id"), per_car, "car_id", "left")
    return joined.where(F.coalesce(F.col("n_recent"), F.lit(0)) == 0).select("car_id", "driver_id", "last_event_time")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines of a topic that occur more than once, with their count.

    Two steps, so the full text of every line is never shuffled: a count per
    (64-bit hash, length) finds the candidates, a partial aggregate of small
    rows; then only lines whose hash repeats are grouped by their exact text
    (equal hashes of different lines are told apart there).
    """
    fingerprint = [F.xxhash64("value").alias("__h"), F.length("value").alias("__len")]
    marked = lines.select("value", *fingerprint)
    candidates = (
        marked.groupBy("__h", "__len").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2).select(
            F.struct("__h", "__len").alias("__fp")
        )
    )
    keyed = marked.select("value", F.struct("__h", "__len").alias("__fp"))
    repeated = lookup_join(keyed, candidates, "__fp", "left_semi", split_hot_keys=False)
    return repeated.groupBy("value").agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)
