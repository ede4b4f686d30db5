"""Ranks over a whole table equal those of a sorted list."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetscope.operators.ranking import with_ranks


def test_ranks_with_many_ties(spark):
    draw = random.Random(6)
    values = [draw.choice([1, 1, 1, 2, None, draw.randrange(400)]) for _ in range(3_000)]
    rows = spark.createDataFrame(list(enumerate(values)), "n int, value int")
    found = with_ranks(rows, F.col("value"), lambda df: df.checkpoint()).collect()
    known = [v for v in values if v is not None]
    expected = {v: (sum(w < v for w in known), known.count(v), sum(w > v for w in known)) for v in set(known)}
    assert len(found) == len(known)
    assert all((r["n_below"], r["n_equal"], r["n_above"]) == expected[r["value"]] for r in found)
