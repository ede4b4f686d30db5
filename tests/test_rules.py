"""Driving rules on hand-written readings, including nulls and rounding ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetscope.functions import rules
from fleetscope.operators import alerts as A

# speed, rpm, gear, expected alert (None: not kept by the alert filter)
CASES = [
    ("on both limits", 120, 6000, 4, False),
    ("speeding only", 121, 3000, 4, True),
    ("high rpm only", 90, 6001, 3, True),
    ("wrong gear only", 90, 3000, 5, True),
    ("all three rules", 200, 8000, 1, True),
    ("expected gear zero", 14, 900, 1, True),
    ("tie at 0.5 rounds up", 15, 900, 1, False),
    ("tie at 2.5 rounds up", 75, 2500, 3, False),
    ("null speed, rpm high", None, 7000, 3, True),
    ("null speed, nothing true", None, 3000, 3, False),
    ("null gear", 60, 3000, None, False),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(name, speed, rpm, gear) for name, speed, rpm, gear, _ in CASES]
    df = spark.createDataFrame(rows, "name string, speed int, rpm int, gear int")
    return df.withColumn("expected_gear", rules.expected_gear(F.col("speed")))


def test_alert_filter(readings):
    kept = {r.name for r in A.alerts(readings).collect()}
    assert kept == {name for name, *_, alert in CASES if alert}


def test_several_rules_give_one_row(readings):
    assert A.alerts(readings).where(F.col("name") == "all three rules").count() == 1


@pytest.mark.parametrize(
    "speed,gear", [(0, 0), (14, 0), (15, 1), (44, 1), (45, 2), (75, 3), (195, 7), (200, 7), (255, 9), (-1, 0), (-16, -1)]
)
def test_expected_gear_bands(spark, speed, gear):
    df = spark.createDataFrame([(speed,)], "speed int")
    assert df.select(rules.expected_gear(F.col("speed"))).first()[0] == gear


def test_expected_gear_does_not_overflow(spark):
    df = spark.createDataFrame([(2147483647,), (None,)], "speed int")
    values = [r[0] for r in df.select(rules.expected_gear(F.col("speed"))).collect()]
    assert values == [71582788, None]


def test_flags_use_three_valued_logic(readings):
    flags = {r.name: r for r in A.with_rule_flags(readings).collect()}
    assert flags["null speed, nothing true"].is_alert is None
    assert flags["null speed, rpm high"].is_alert is True
    assert flags["null gear"].is_wrong_gear is None


def test_expected_gear_matches_integer_arithmetic(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=20, deadline=None)
    @given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=50))
    def check(speeds):
        df = spark.createDataFrame([(s,) for s in speeds], "speed int")
        got = [r[0] for r in df.select(rules.expected_gear(F.col("speed"))).collect()]
        assert got == [(s + 15) // 30 for s in speeds]

    check()
