"""Unmatched readings with a registry that lists a car twice (rows made up for the test)."""

from __future__ import annotations

from fleetscope.operators import quality as Q
from fleetscope.sources import tables


def test_one_row_per_message_and_resolved_duplicates_are_not_unmatched(spark):
    models = spark.createDataFrame([(1, "Brand", "Model")], "model_id int, car_brand string, car_model string")
    colors = spark.createDataFrame([(1, "Red")], "color_id int, color_name string")
    cars = spark.createDataFrame(
        [
            (10, None, 1, 1),  # resolves
            (10, None, 99, 1),  # same id again, unknown model
            (20, None, 99, 1),  # unknown model
            (20, None, 1, None),  # same id again, no color
            (30, None, 1, 5),  # unknown color
        ],
        "car_id long, driver_id long, model_id int, color_id int",
    )
    dims = tables.Dimensions(cars=cars, models=models, colors=colors)
    readings = spark.createDataFrame(
        [(0, i, car) for i, car in enumerate([10, 20, 30, 40, None])],
        "kafka_partition int, kafka_offset long, car_id int",
    )
    got = {(r.kafka_offset, r.reason) for r in Q.unmatched(readings, dims).collect()}
    assert got == {(1, "unknown_model"), (2, "no_color"), (3, "no_car"), (4, "no_car")}
