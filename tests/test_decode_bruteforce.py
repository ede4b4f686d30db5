"""decode_readings equals a plain Python reading of the same rules, message by message."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from helpers import data_root

from fleetscope.plans.readings import decoded
from fleetscope.sources import tables

TIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def _int(v):
    return v if type(v) is int and -(2**31) <= v < 2**31 else None


def _time(v):
    if not isinstance(v, str) or not TIME.fullmatch(v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace(" ", "T"))
    except ValueError:
        return None


def python_decode(value: bytes | None):
    empty = (None,) * 6
    if value is None:
        return empty
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    event_id = obj.get("event_id")
    if isinstance(event_id, bool) or isinstance(event_id, (int, float)):
        event_id = "number"  # Spark keeps a number's JSON text; only its presence is compared
    return (
        event_id,
        _time(obj.get("event_time")),
        _int(obj.get("car_id")),
        _int(obj.get("speed")),
        _int(obj.get("rpm")),
        _int(obj.get("gear")),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_decode_matches_python(spark, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    raw = pq.read_table(tables.table_path(folder, "sensor_messages"), columns=["kafka_partition", "kafka_offset", "value"])
    want = {(r["kafka_partition"], r["kafka_offset"]): python_decode(r["value"]) for r in raw.to_pylist()}
    got = {}
    for r in decoded(spark, folder, with_position=True).collect():
        event_id = r.event_id
        if want[(r.kafka_partition, r.kafka_offset)][0] == "number":
            event_id = "number"
        got[(r.kafka_partition, r.kafka_offset)] = (event_id, r.event_time, r.car_id, r.speed, r.rpm, r.gear)
    assert got == want
