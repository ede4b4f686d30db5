"""Decoding and encoding of topic messages, on hand-written payloads.

All payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions import codec
from fleetscope.operators import enrich as E

GOOD = '{"event_id": "e1", "event_time": "2026-03-02T04:03:43.938474", "car_id": 1857510, "speed": 8, "rpm": 1550, "gear": 1}'


def _decode(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "value string")
    return [r.asDict() for r in E.decode_readings(df).collect()]


@pytest.mark.parametrize("payload", [None, "", "null", "{}", "[]", '[{"car_id": 1}]', "not json", '{"car_id": 1', GOOD + " xyz", GOOD + GOOD, GOOD + ",null] xyz", GOOD + ",null],[{}"])
def test_non_objects_decode_to_all_null(spark, payload):
    (row,) = _decode(spark, [payload])
    assert all(v is None for v in row.values())


def test_good_reading(spark):
    (row,) = _decode(spark, [GOOD])
    assert row == {
        "event_id": "e1",
        "event_time": dt.datetime(2026, 3, 2, 4, 3, 43, 938474),
        "car_id": 1857510,
        "speed": 8,
        "rpm": 1550,
        "gear": 1,
    }


@pytest.mark.parametrize("bad", ['"7"', "4.0", "87.5", "3000000000", "1e2", "null", "true"])
def test_bad_integer_field_is_null_and_others_kept(spark, bad):
    payload = GOOD.replace('"speed": 8', f'"speed": {bad}')
    (row,) = _decode(spark, [payload])
    assert row["speed"] is None
    assert row["car_id"] == 1857510 and row["rpm"] == 1550 and row["event_id"] == "e1"


def test_unknown_and_wrong_case_fields_are_ignored(spark):
    payload = GOOD.replace('"speed": 8', '"Speed": 8, "fw": "2.5.0-β"')
    (row,) = _decode(spark, [payload])
    assert row["speed"] is None and row["gear"] == 1


def test_string_field_given_a_number_keeps_its_text(spark):
    (row,) = _decode(spark, [GOOD.replace('"e1"', "3")])
    assert row["event_id"] == "3"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-02T04:03:43", dt.datetime(2026, 3, 2, 4, 3, 43)),
        ("2026-03-02 04:03:43.5", dt.datetime(2026, 3, 2, 4, 3, 43, 500000)),
        ("02/03/2026 04:03", None),
        ("2026-03-02T04:03:43Z", None),
        ("2026-02-30T00:00:00", None),
    ],
)
def test_event_time_forms(spark, text, expected):
    (row,) = _decode(spark, [GOOD.replace("2026-03-02T04:03:43.938474", text)])
    assert row["event_time"] == expected


def test_event_time_as_epoch_number_is_null(spark):
    (row,) = _decode(spark, [GOOD.replace('"2026-03-02T04:03:43.938474"', "1773052341")])
    assert row["event_time"] is None and row["car_id"] == 1857510


def test_invalid_utf8_is_not_an_object(spark):
    df = spark.createDataFrame([(bytearray(b"\xff\xfe\x00\x01garbage"),)], "value binary")
    (row,) = E.decode_readings(df).collect()
    assert all(v is None for v in row)
    (text,) = df.select(codec.as_text(F.col("value"))).first()
    assert text.startswith("�")


@pytest.mark.parametrize("written,expected", [("4", 4), ("4.0", 4), ("4.5", None), ('"4"', None), ("1e300", None)])
def test_enriched_expected_gear(spark, written, expected):
    line = '{"event_id": "e", "speed": 120, "gear": 4, "expected_gear": %s, "model_name": "Strand "}' % written
    df = spark.createDataFrame([(line,)], "value string")
    (row,) = E.decode_enriched(df).collect()
    assert row["expected_gear"] == expected
    assert row["model_name"] == "Strand "
    (strict,) = E.decode_enriched(df, strict_expected_gear=True).collect()
    assert strict["expected_gear"] == (4 if written == "4" else None)


def test_encode_then_decode_gives_the_row_back(spark):
    rows = [
        ("e1", dt.datetime(2026, 3, 2, 4, 3, 43, 1), 1, 90, 3000, 3, 3, 123456789, "Nørvik", "Strand ", "Frost"),
        ("e2", None, 2, None, 100, 1, None, None, "Corvane", "5", "Teal"),
    ]
    df = spark.createDataFrame(rows, schemas.ENRICHED)
    encoded = df.select(codec.json_value(*schemas.ENRICHED_COLUMNS).alias("value"))
    texts = [r.value for r in encoded.collect()]
    assert '"event_time":"2026-03-02T04:03:43.000001"' in texts[0]
    assert '"expected_gear":3' in texts[0] and "speed" not in texts[1]
    back = E.decode_enriched(encoded, long_driver_id=True).select(*schemas.ENRICHED_COLUMNS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_encode_decode_round_trip_on_random_rows(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    text = st.one_of(st.none(), st.text(max_size=12))
    small_int = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
    moment = st.one_of(
        st.none(),
        st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)),
    )
    row = st.tuples(
        text, moment, small_int, small_int, small_int, small_int, small_int,
        st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62)), text, text, text,
    )

    @settings(max_examples=15, deadline=None)
    @given(st.lists(row, min_size=1, max_size=20))
    def check(rows):
        df = spark.createDataFrame(rows, schemas.ENRICHED)
        encoded = df.select(codec.json_value(*schemas.ENRICHED_COLUMNS).alias("value"))
        back = E.decode_enriched(encoded, long_driver_id=True).select(*schemas.ENRICHED_COLUMNS)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)

    check()
