"""Date-partitioned history: re-runs replace, backfills touch only their range."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from fleetscope.plans import history
from fleetscope.plans.readings import enriched


def test_history_rerun_keeps_the_same_rows(spark, small):
    df = history.enriched_history_partitioned(spark, small, runs=2)
    once = history.with_event_date(enriched(spark, small))
    assert df.count() == once.count()
    assert df.where(F.col("event_date").isNull()).count() == once.where(F.col("event_time").isNull()).count()


def test_repeated_backfill_job_returns_the_same_rows(spark, small):
    once = history.alerts_backfill_range(spark, small)
    twice = history.alerts_backfill_range(spark, small, runs=2)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
