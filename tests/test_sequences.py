"""Trips and streaks do not depend on the time bucket used to balance the work."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetscope.operators import alerts as A
from fleetscope.operators import sequences as SQ
from fleetscope.plans.readings import enriched


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def flagged(spark, medium):
    return A.rule_flags(enriched(spark, medium)).cache()


@pytest.mark.parametrize("bucket", ["1 minute", "7 minutes", "1 day"])
def test_trips_independent_of_bucket(flagged, bucket):
    _same(SQ.trips(flagged, "5 minutes", bucket), SQ.trips(flagged, "5 minutes", "1 hour"))


@pytest.mark.parametrize("bucket", ["1 minute", "1 day"])
def test_streaks_independent_of_bucket(flagged, bucket):
    _same(SQ.streaks(flagged, 3, bucket), SQ.streaks(flagged, 3, "1 hour"))


def test_hand_written_trips_and_streaks(spark):
    """Readings made up for the test: two trips of one car, split by a 6-minute pause."""
    t0 = dt.datetime(2026, 3, 3, 23, 58, 0)
    rows = [
        ("a", t0, 1, 130, True),
        ("b", t0 + dt.timedelta(minutes=1), 1, 125, True),
        ("c", t0 + dt.timedelta(minutes=1), 1, 140, True),
        ("d", t0 + dt.timedelta(minutes=4), 1, 50, None),
        ("e", t0 + dt.timedelta(minutes=10), 1, 130, True),
        ("f", t0 + dt.timedelta(minutes=11), 1, 131, True),
        ("g", t0 + dt.timedelta(minutes=12), 1, 132, True),
    ]
    df = spark.createDataFrame(rows, "event_id string, event_time timestamp, car_id int, speed int, is_alert boolean")
    trips = sorted(SQ.trips(df, "5 minutes", "1 hour").collect())
    assert [(t.trip_start, t.trip_end, t.n_readings, t.max_speed, t.n_alerts) for t in trips] == [
        (t0, t0 + dt.timedelta(minutes=4), 4, 140, 3),
        (t0 + dt.timedelta(minutes=10), t0 + dt.timedelta(minutes=12), 3, 132, 3),
    ]
    streaks = sorted(SQ.streaks(df, 3, "1 minute").collect())
    assert [(s.streak_start, s.n_readings) for s in streaks] == [(t0, 3), (t0 + dt.timedelta(minutes=10), 3)]


def _python_trips(rows, gap_s):
    out = {}
    for car in {r[2] for r in rows}:
        mine = sorted((r for r in rows if r[2] == car), key=lambda r: r[1])
        start, prev = None, None
        for r in mine:
            if prev is None or (r[1] - prev).total_seconds() > gap_s:
                start = r[1]
            prev = r[1]
            t = out.setdefault((car, start), [start, r[1], 0, None, 0])
            t[1] = max(t[1], r[1])
            t[2] += 1
            t[3] = r[3] if t[3] is None else (max(t[3], r[3]) if r[3] is not None else t[3])
            t[4] += 1 if r[4] else 0
    return {(car, *v) for (car, _), v in out.items()}


def _python_streaks(rows, min_len):
    out = set()
    for car in {r[2] for r in rows}:
        mine = sorted((r for r in rows if r[2] == car), key=lambda r: (r[1], r[0]))
        run = []
        for r in mine + [None]:
            if r is not None and r[4] is True:
                run.append(r)
                continue
            if len(run) >= min_len:
                out.add((car, run[0][1], run[-1][1], len(run)))
            run = []
    return out


def test_random_timelines_match_a_plain_python_scan(spark):
    """Timelines made up for the test: minute offsets with repeats, exact 5-minute gaps and null flags."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    t0 = dt.datetime(2026, 3, 1, 23, 40)
    reading = st.tuples(
        st.integers(min_value=0, max_value=3),
        st.sampled_from([0, 1, 2, 5, 6, 10, 55, 60, 61, 65, 70, 120, 125, 126]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=200)),
        st.sampled_from([True, False, None]),
    )

    @settings(max_examples=12, deadline=None)
    @given(st.lists(reading, min_size=1, max_size=25), st.sampled_from(["1 minute", "7 minutes", "1 hour"]))
    def check(draws, bucket):
        rows = [
            (f"e{i}", t0 + dt.timedelta(minutes=m), car, speed, flag)
            for i, (car, m, speed, flag) in enumerate(draws)
        ]
        df = spark.createDataFrame(
            rows, "event_id string, event_time timestamp, car_id int, speed int, is_alert boolean"
        )
        trips = {tuple(r) for r in SQ.trips(df, "5 minutes", bucket).collect()}
        assert trips == _python_trips(rows, 300)
        streaks = {tuple(r) for r in SQ.streaks(df, 2, bucket).collect()}
        assert streaks == _python_streaks(rows, 2)

    check()
