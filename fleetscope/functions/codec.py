"""Message codec: JSON text on a topic to typed columns and back.

Decoding is permissive. A value that is not exactly one JSON object in valid
UTF-8 gives all fields null; a field of the wrong JSON type gives that field null and keeps the
others. Nothing raises on bad input, so one malformed message never fails a
job. All of it is Spark built-ins (``from_json``/``to_json``) running in the
JVM; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope import schemas

# The only event_time text accepted: date, 'T' or a space, time, and an
# optional fraction of one to six digits. Read as UTC.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Timestamps go on the wire with exactly six fraction digits and no zone.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# The field of the item that ends a parsed list.
_END = "__end"

_JSON_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC"}

# Raw field types as parsed by from_json: integers must be JSON integers that
# fit 32 bits (Spark's JSON reader nulls strings, fractions, exponents and
# overflow for an int field); event_time is kept as text and parsed below.
_RAW_READING = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("car_id", T.IntegerType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("rpm", T.IntegerType()),
        T.StructField("gear", T.IntegerType()),
    ]
)

# Enriched lines: expected_gear is read as a number and accepted when it is
# integral (old writers put 4.0 where they meant 4).
_RAW_ENRICHED = T.StructType(
    _RAW_READING.fields
    + [
        T.StructField("expected_gear", T.DoubleType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("color_name", T.StringType()),
    ]
)

# The same, but expected_gear must be a JSON integer, as the first alert job
# read it.
_RAW_ENRICHED_STRICT = T.StructType(
    [
        T.StructField(f.name, T.IntegerType() if f.name == "expected_gear" else f.dataType)
        for f in _RAW_ENRICHED.fields
    ]
)

# Presence check: every field as text, null only when absent or JSON null.
_PRESENCE = T.StructType([T.StructField(n, T.StringType()) for n in schemas.READING_COLUMNS])


def as_text(value: Column) -> Column:
    """Bytes or text read as UTF-8; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def one_object(value: Column, schema: T.StructType) -> Column:
    """The value parsed as exactly one JSON object; null for anything else.

    ``from_json`` stops reading after the first object. Here the value is the
    first item of a list whose second and last item repeats a hash of the value.
    Text behind the object breaks the list or moves that item, and a value cannot
    carry its own hash. Invalid UTF-8 is no JSON.
    """
    text = F.try_validate_utf8(value.cast("string"))
    stamp = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), stamp, F.lit('"}]'))
    item = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    items = F.from_json(listed, T.ArrayType(item), _JSON_OPTIONS)

    def checked(found: Column) -> Column:
        ended = (F.size(found) == 2) & (F.get(found, 1)[_END] == stamp)
        return F.when(ended, F.get(found, 0).dropFields(_END))

    # A lambda over a one-item array: the list is parsed once however often it is used.
    return F.transform(F.array(items), checked)[0]


def parse_event_time(text: Column) -> Column:
    """ISO text without a zone to a UTC timestamp; anything else to null."""
    utc_text = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), utc_text.try_cast(T.TimestampType()))


def integral_or_null(number: Column) -> Column:
    """A double that holds a whole 32-bit value, as an int; else null."""
    whole = number.try_cast(T.IntegerType())
    return F.when(whole.cast(T.DoubleType()) == number, whole)


def raw_reading(value: Column) -> Column:
    """The reading fields as parsed, with event_time still text.

    Expand it with ``inline(array(...))`` (see ``fleetscope.operators.enrich``)
    so the JSON is parsed once per row: field references to a bare
    ``from_json`` would let the optimizer copy the parse into pushed filters.
    """
    return one_object(value, _RAW_READING)


def raw_enriched(value: Column, strict_expected_gear: bool = False, long_driver_id: bool = False) -> Column:
    """The enriched fields as parsed, with event_time text and expected_gear a double.

    With ``strict_expected_gear`` expected_gear must be a JSON integer, which
    is how the first alert job read the field, so 4.0 gives null. With
    ``long_driver_id`` driver_id is read as a 64-bit integer, as the
    registry stores it.
    """
    schema = _RAW_ENRICHED_STRICT if strict_expected_gear else _RAW_ENRICHED
    if long_driver_id:
        schema = T.StructType(
            [T.StructField(f.name, T.LongType()) if f.name == "driver_id" else f for f in schema.fields]
        )
    return one_object(value, schema)


def typed_event_time() -> Column:
    return parse_event_time(F.col("event_time")).alias("event_time")


def typed_expected_gear() -> Column:
    """expected_gear written as 4 or 4.0 gives 4; 4.5, strings and overflow give null."""
    return integral_or_null(F.col("expected_gear")).alias("expected_gear")


def lacks_field(value: Column) -> Column:
    """True when a JSON object has a reading field absent or set to null."""
    parsed = F.from_json(value.cast("string"), _PRESENCE, _JSON_OPTIONS)
    return F.exists(F.array(parsed), lambda row: reduce(or_, [row[c].isNull() for c in schemas.READING_COLUMNS]))


def json_value(*columns: str | Column) -> Column:
    """One flat JSON object of the given columns; null columns are left out."""
    return F.to_json(
        F.struct(*columns),
        {
            "timestampFormat": WIRE_TIMESTAMP_FORMAT,
            "timeZone": "UTC",
            "ignoreNullFields": "true",
        },
    )
