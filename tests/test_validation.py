"""Validation reasons on hand-written messages (all made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetscope import schemas
from fleetscope.operators import quality as Q

GOOD = '{"event_id": "e", "event_time": "2026-03-02T04:03:43", "car_id": 1, "speed": 50, "rpm": 2000, "gear": 2}'

CASES = [
    (None, "null_value"),
    ("", "not_json_object"),
    ("[]", "not_json_object"),
    ("null", "not_json_object"),
    ("plain words", "not_json_object"),
    ('{"event_id": "e"', "not_json_object"),
    (GOOD + " xyz", "not_json_object"),
    (GOOD + ",null] xyz", "not_json_object"),
    (GOOD + GOOD, "not_json_object"),
    (GOOD + "," + GOOD, "not_json_object"),
    (GOOD + "]", "not_json_object"),
    (b'{"note": "\xff", ' + GOOD[1:].encode(), "not_json_object"),
    (f" {GOOD}\n", None),
    ("{}", "missing_field"),
    (GOOD.replace('"gear": 2', '"gear": null'), "missing_field"),
    (GOOD.replace('"speed": 50', '"Speed": 50'), "missing_field"),
    (GOOD.replace('"speed": 50', '"speed": "50"'), "bad_type"),
    (GOOD.replace('"gear": 2', '"gear": 2.0'), "bad_type"),
    (GOOD.replace('"2026-03-02T04:03:43"', '"02/03/2026 04:03"'), "bad_type"),
    (GOOD.replace('"2026-03-02T04:03:43"', "1773052341"), "bad_type"),
    (GOOD.replace('"speed": 50', '"speed": 255'), "out_of_range"),
    (GOOD.replace('"gear": 2', '"gear": 0'), "out_of_range"),
    (GOOD.replace('"rpm": 2000', '"rpm": 8001'), "out_of_range"),
    (GOOD, None),
    (GOOD.replace("}", ', "fw": "2.5.0-\\u03b2"}'), None),
]


@pytest.mark.parametrize("value,reason", CASES)
def test_first_failing_reason(spark, value, reason):
    payload = None if value is None else bytearray(value if isinstance(value, bytes) else value.encode())
    record = spark.createDataFrame(
        [(None, payload, "t", 0, 0, dt.datetime(2026, 3, 2, 4, 4), 0)], schemas.TOPIC_RECORD
    )
    (row,) = Q.validate(record).collect()
    assert row["reason"] == reason
    assert row["status"] == ("valid" if reason is None else "rejected")
