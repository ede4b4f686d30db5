"""As-of and interval joins equal plain scans, also with one key that has most rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetscope.operators.asof import as_of
from fleetscope.operators.overlaps import meeting_pairs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _draw(seed: int, n: int) -> list[tuple]:
    """Made-up keys and times, most of them of key 1, with repeats and missing values."""
    draw = random.Random(seed)
    return [
        (
            draw.choice([1, 1, 1, 1, 2, 3, None]),
            None if draw.random() < 0.03 else T0 + dt.timedelta(minutes=draw.randrange(3_000), microseconds=draw.randrange(2)),
            draw.choice([None, 5, 6, 7]),
        )
        for _ in range(n)
    ]


@pytest.mark.parametrize("bucket", ["1 minute", "7 hours", "90 days"])
def test_as_of_equals_a_scan(spark, bucket):
    facts, records = _draw(1, 1_500), _draw(2, 300)
    left = spark.createDataFrame([(i, k, t) for i, (k, t, _) in enumerate(facts)], "n int, car int, at timestamp")
    right = spark.createDataFrame(records, "car int, at timestamp, driver int")
    found = {r["n"]: r["record"] for r in as_of(left, right, "car", "at", ["driver"], bucket).collect()}
    expected = {}
    for i, (key, time, _) in enumerate(facts):
        if key is None or time is None:
            continue
        earlier = [(t, d is not None, d or 0) for k, t, d in records if k == key and t is not None and t <= time]
        best = max(earlier, default=None)
        expected[i] = best and (best[0], best[2] if best[1] else None)
    stamped = {n: r and (r["at"].astimezone(dt.timezone.utc), r["driver"]) for n, r in found.items()}
    assert stamped == expected


@pytest.mark.parametrize("cell", ["1 minute", "5 hours", "90 days"])
@pytest.mark.parametrize("within", ["0 seconds", "1 microsecond", "10 minutes"])
def test_meeting_pairs_equal_all_comparisons(spark, cell, within):
    draw, rows = random.Random(8), []
    for driver, start, _ in _draw(3, 150):
        length = dt.timedelta(minutes=draw.choice([0, 5, 240]))
        rows.append((driver, draw.randrange(5), start, start and start + length))
    trips = spark.createDataFrame(rows, "driver int, car int, start timestamp, end timestamp")
    pairs = meeting_pairs(trips, "driver", "car", "start", "end", within, cell).collect()
    limit, expected = {"0": 0, "1": 1, "10": 600_000_000}[within.split()[0]], []
    for a in rows:
        for b in rows:
            if None not in (*a, *b) and a[0] == b[0] and a[1] < b[1]:
                apart = max(a[2] - b[3], b[2] - a[3], dt.timedelta(0)) // dt.timedelta(microseconds=1)
                if apart == 0 or apart < limit:
                    expected.append((a[0], *a[1:], *b[1:], apart))

    def plain(value):
        return value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value

    found = [(p["driver"], *map(plain, p["first"]), *map(plain, p["second"]), p["apart_us"]) for p in pairs]
    assert sorted(found) == sorted(expected)
