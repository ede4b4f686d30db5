"""The shuffle path of lookup_join (hot keys split over salts) equals a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.operators.joins import hot_keys, lookup_join


def _facts(spark):
    # One hot key (7) with most rows, some cold keys, nulls and an unknown key.
    hot = spark.range(5000).select(F.lit(7).alias("k"), F.col("id").alias("v"))
    cold = spark.range(300).select((F.col("id") % 30).cast("int").alias("k"), F.col("id").alias("v"))
    odd = spark.createDataFrame([(None, 1), (999, 2)], "k int, v long")
    return hot.unionByName(cold).unionByName(odd)


def _dim(spark):
    # Key 3 is listed twice, so its facts must come out twice.
    rows = [(k, f"name-{k}") for k in range(30)] + [(3, "three-again")]
    return spark.createDataFrame(rows, "k int, name string")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_keys_are_found(spark):
    found = hot_keys(_facts(spark), "k", min_rows=1000, rows_per_salt=500).collect()
    # 5000 hot rows plus 10 cold rows with key 7: 5010 rows, 11 salts of 500.
    assert [(r[0], r[1]) for r in found] == [(7, 11)]


def test_salted_inner_and_left_joins_equal_plain_joins(spark):
    facts, dim = _facts(spark), _dim(spark)
    for how in ("inner", "left"):
        salted = lookup_join(facts, dim, "k", how, broadcast_max_rows=0, hot_key_min_rows=1000, rows_per_salt=500)
        plain = facts.join(dim.withColumnRenamed("k", "dk"), F.col("k") == F.col("dk"), how).drop("dk")
        _same(salted.select("k", "v", "name"), plain.select("k", "v", "name"))


def test_salted_anti_join_equals_plain(spark):
    facts, dim = _facts(spark), _dim(spark)
    salted = lookup_join(facts, dim, "k", "left_anti", broadcast_max_rows=0, hot_key_min_rows=1000, rows_per_salt=500)
    plain = facts.join(dim, "k", "left_anti")
    _same(salted.select("k", "v"), plain.select("k", "v"))


def test_small_dimension_is_broadcast(spark):
    plan = lookup_join(_facts(spark), _dim(spark), "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_known_hot_keys_skip_the_counting_pass(spark):
    facts, dim = _facts(spark), _dim(spark)
    known = spark.createDataFrame([(7, 5010)], "k int, n long")
    salted = lookup_join(facts, dim, "k", broadcast_max_rows=0, rows_per_salt=500, known_hot_keys=known)
    plain = facts.join(dim, "k")
    _same(salted.select("k", "v", "name"), plain.select("k", "v", "name"))


def test_enrichment_shuffle_path_equals_broadcast_path(spark, medium):
    from fleetscope.operators import enrich as E
    from fleetscope.sources import tables

    dims = tables.read_dimensions(spark, medium)
    readings = E.decode_readings(tables.read_messages(spark, medium))
    broadcast = E.enrich(readings, dims)
    # Force the shuffle join; the test car (about a tenth of all messages) is hot.
    shuffled = E.enrich(readings, dims, broadcast_max_rows=0, hot_key_min_rows=500, rows_per_salt=200)
    assert "__lookup_salt" in shuffled._jdf.queryExecution().optimizedPlan().toString()
    _same(broadcast, shuffled)


def test_known_hot_keys_split_a_stream_join(spark, small):
    from fleetscope.operators import enrich as E
    from fleetscope.sources import tables
    from fleetscope.streaming import jobs

    dims = tables.read_dimensions(spark, small)
    records = tables.read_messages(spark, small)
    known = spark.createDataFrame([(1000042, 500)], "car_id long, n long")
    salted = jobs.enrich_stream(
        records, E.car_profiles(dims), broadcast_max_rows=0, rows_per_salt=100, known_hot_keys=known
    )
    assert "__lookup_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    batch = E.enrich(E.decode_readings(records), dims)
    _same(salted, batch)
