"""UTC calendar helpers that do not depend on the session time zone.

They work on microseconds since the epoch, so a day or an hour is the same
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def interval_micros(text: str) -> int:
    """Microseconds in a duration such as '15 minutes', '1 hour' or '36 hours'."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "hour": MICROS_PER_HOUR,
        "day": MICROS_PER_DAY,
        "week": 7 * MICROS_PER_DAY,
    }[unit]
    return int(float(amount) * scale)
