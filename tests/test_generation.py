"""Properties of the seeded load-test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import synthetic
from fleetscope.sources import tables


@pytest.fixture(scope="module")
def dims(spark, small):
    return tables.read_dimensions(spark, small)


def test_cars_are_unique_in_range_and_valid(spark, dims):
    cars = synthetic.cars(spark, 50_000, 11, dims.models, dims.colors)
    stats = cars.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("car_id").alias("ids"),
        F.min("car_id").alias("lo"),
        F.max("car_id").alias("hi"),
        F.min("driver_id").alias("dlo"),
        F.max("driver_id").alias("dhi"),
    ).first()
    assert stats.n == stats.ids == 50_000
    assert 1_000_000 <= stats.lo and stats.hi <= 9_999_999
    assert 100_000_000 <= stats.dlo and stats.dhi <= 999_999_999
    assert cars.join(dims.models, "model_id", "left_anti").count() == 0
    assert cars.join(dims.colors, "color_id", "left_anti").count() == 0
    assert cars.where(F.greatest(*[F.col(c).isNull() for c in cars.columns])).count() == 0


def test_same_seed_same_rows_other_seed_other_rows(spark, dims):
    a = synthetic.cars(spark, 1000, 5, dims.models, dims.colors)
    b = synthetic.cars(spark, 1000, 5, dims.models, dims.colors).repartition(7)
    c = synthetic.cars(spark, 1000, 6, dims.models, dims.colors)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0


def test_too_many_cars_is_an_error(spark, dims):
    with pytest.raises(ValueError):
        synthetic.cars(spark, 9_000_001, 1, dims.models, dims.colors)


def test_readings_cover_every_car_and_tick(spark, dims):
    readings = synthetic.readings(dims.cars, 30, "2026-03-01 00:00:00", "1 second", 3)
    n_cars = dims.cars.select("car_id").distinct().count()
    stats = readings.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("event_id").alias("ids"),
        F.count_distinct("car_id", "event_time").alias("keys"),
        F.min("speed"), F.max("speed"), F.min("gear"), F.max("gear"), F.max("rpm"),
    ).first()
    assert stats.n == stats.ids == stats.keys == 30 * n_cars
    assert stats[3] >= 0 and stats[4] <= 200 and stats[5] >= 1 and stats[6] <= 7 and stats[7] <= 8000
    assert readings.where(~F.col("event_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0


def test_tick_stream_publishes_the_same_readings_as_the_table(spark, dims):
    import tempfile

    from fleetscope.operators import enrich as E
    from fleetscope.sources.topics import Topic, read_batch, run_to_end
    from fleetscope.streaming import generator

    scratch = tempfile.mkdtemp(prefix="ticks-")
    car_ids = dims.cars.select("car_id").distinct()
    topic = Topic.lines(f"{scratch}/readings")
    for _ in range(2):  # two runs on one checkpoint: ticks 0-1, then 2-3
        ticks = generator.tick_stream(spark, ticks_per_batch=2)
        run_to_end(generator.publish_readings(ticks, car_ids, topic, f"{scratch}/cp", "2026-03-01 00:00:00", seed=5))
    published = E.decode_readings(read_batch(spark, topic)).withColumn("car_id", F.col("car_id").cast("long"))
    table = synthetic.readings(dims.cars, 4, "2026-03-01 00:00:00", "1 second", 5)
    assert published.exceptAll(table).count() == 0 and table.exceptAll(published).count() == 0


def test_cars_do_not_depend_on_the_number_of_tasks(spark, dims):
    one = synthetic.cars(spark, 5000, 4, dims.models, dims.colors, partitions=1)
    many = synthetic.cars(spark, 5000, 4, dims.models, dims.colors, partitions=13)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_readings_do_not_depend_on_the_number_of_tasks(spark, dims):
    ids = dims.cars.select("car_id").distinct()
    one = synthetic.readings(ids.coalesce(1), 5, "2026-03-01 00:00:00", "1 second", 4)
    many = synthetic.readings(ids.repartition(9), 5, "2026-03-01 00:00:00", "1 second", 4)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_fleet_snapshot_is_replaced_not_appended(spark, dims):
    import tempfile

    from fleetscope.plans.generation import generate_fleet

    out = f"{tempfile.mkdtemp(prefix='fleet-')}/cars"
    generate_fleet(spark, dims.models, dims.colors, 30, 1, out)
    second = generate_fleet(spark, dims.models, dims.colors, 12, 2, out)
    assert second.count() == 12
    assert second.exceptAll(synthetic.cars(spark, 12, 2, dims.models, dims.colors)).count() == 0
