"""Readings whose alert never comes, from made-up rows of both topics."""

from __future__ import annotations

import datetime as dt
import tempfile

from fleetscope.operators.asof import as_of
from fleetscope.streaming import missed

BOUND = 10 * 60 * 1_000_000
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Made up for the test: kind, offset, minutes after T0 and event id.
ROWS = [
    ("reading", 0, 0, "answered"),
    ("alert", 0, 10, "answered"),
    ("reading", 1, 1, "late"),
    ("alert", 1, 12, "late"),
    ("reading", 2, 2, "never"),
    ("reading", 3, 3, "sent twice"),
    ("alert", 2, 4, "sent twice"),
    ("reading", 4, 5, "sent twice"),
    ("reading", 5, 6, "early"),
    ("alert", 3, 5, "early"),
    ("alert", 4, 13, None),
    ("reading", 6, 21, "waiting"),
    ("passing", 7, 30, None),
]


def _rows(spark, rows):
    made = [(kind, 0, offset, T0 + dt.timedelta(minutes=at), event, 1) for kind, offset, at, event in rows]
    return spark.createDataFrame(made, missed.WAITING)


def _reported(spark, path: str) -> list[int]:
    return sorted(r["kafka_offset"] for r in missed.missed_alerts(spark, path).collect())


def test_each_reading_is_looked_up_once_and_reported_once(spark, monkeypatch):
    path, looked_up = tempfile.mkdtemp(prefix="missed-"), spark.sparkContext.accumulator(0)

    def counting(*args):
        def count(batches):
            for batch in batches:
                looked_up.add(batch.num_rows)
                yield batch

        found = as_of(*args)
        return found.mapInArrow(count, found.schema)

    monkeypatch.setattr(missed, "as_of", counting)
    missed.settle(spark, _rows(spark, ROWS), 0, path, BOUND)
    assert looked_up.value == sum(kind == "reading" for kind, *_ in ROWS)
    # The alert topic has come to minute 13: only readings before minute 3 are overdue.
    assert _reported(spark, path) == [1, 2]
    missed.close_run(spark, path)
    assert _reported(spark, path) == [1, 2, 4, 5]
    # The last reading waits on, and an alert of the next run answers it.
    missed.settle(spark, _rows(spark, [("alert", 5, 31, "waiting"), ("passing", 8, 50, None)]), 2, path, BOUND)
    missed.close_run(spark, path)
    assert _reported(spark, path) == [1, 2, 4, 5]


def test_empty_topics_report_nothing(spark):
    path = tempfile.mkdtemp(prefix="missed-")
    missed.settle(spark, _rows(spark, []), 0, path, BOUND)
    missed.close_run(spark, path)
    assert _reported(spark, path) == []
