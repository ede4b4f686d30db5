"""The command-line jobs, run on local folders: generate, enrich, detect alerts."""

from __future__ import annotations

import tempfile

from fleetscope import cli, schemas
from fleetscope.operators import alerts as A
from fleetscope.operators import enrich as E
from fleetscope.sources import tables
from fleetscope.sources.topics import Topic, read_batch


def test_generate_enrich_and_detect(spark, small, capsys):
    scratch = tempfile.mkdtemp(prefix="cli-")
    dims = tables.read_dimensions(spark, small)
    tables.write_csv_snapshot(dims.models, f"{scratch}/dims/car_models")
    tables.write_csv_snapshot(dims.colors, f"{scratch}/dims/car_colors")
    assert cli.main(["generate-fleet", "--lookups-folder", f"{scratch}/dims", "--output", f"{scratch}/dims/cars",
                     "--n", "25", "--seed", "3"]) == 0
    assert cli.main(["generate-readings", "--cars", f"{scratch}/dims/cars", "--topic", f"{scratch}/readings",
                     "--ticks", "4", "--seed", "3"]) == 0
    readings = E.decode_readings(read_batch(spark, Topic.lines(f"{scratch}/readings")))
    assert readings.count() == 100

    # The published lines are enriched as they are, and shown as text.
    assert cli.main(["enrich", "--readings-topic", f"{scratch}/readings", "--lines", "--available-now",
                     "--enriched-topic", f"{scratch}/from-lines", "--dims-folder", f"{scratch}/dims",
                     "--checkpoint", f"{scratch}/cp-lines"]) == 0
    capsys.readouterr()
    assert cli.main(["show-topic", "--topic", f"{scratch}/from-lines"]) == 0
    assert capsys.readouterr().out.count('"expected_gear"') == 100

    # Land the published lines as topic records so the enrichment job can read them;
    # the partition, offsets and arrival time are made up for the test.
    records = read_batch(spark, Topic.lines(f"{scratch}/readings")).selectExpr(
        "CAST(NULL AS BINARY) AS msg_key", "CAST(value AS BINARY) AS value", "'readings' AS topic",
        "0 AS kafka_partition", "monotonically_increasing_id() AS kafka_offset",
        "TIMESTAMP '2026-03-01 00:00:10' AS kafka_time", "0 AS kafka_time_type",
    )
    records.write.parquet(f"{scratch}/records")
    assert cli.main(["enrich", "--readings-topic", f"{scratch}/records", "--enriched-topic", f"{scratch}/enriched",
                     "--dims-folder", f"{scratch}/dims", "--checkpoint", f"{scratch}/cp-enrich",
                     "--available-now", "--max-files-per-trigger", "1"]) == 0
    assert cli.main(["detect-alerts", "--enriched-topic", f"{scratch}/enriched", "--alert-topic", f"{scratch}/alerts",
                     "--checkpoint", f"{scratch}/cp-alerts", "--available-now"]) == 0
    enriched = E.decode_enriched(read_batch(spark, Topic.lines(f"{scratch}/enriched")), long_driver_id=True)
    alerts = E.decode_enriched(read_batch(spark, Topic.lines(f"{scratch}/alerts")), long_driver_id=True)
    assert enriched.count() == 100
    expected = A.alerts(enriched.select(*schemas.ENRICHED_COLUMNS))
    assert alerts.select(*schemas.ENRICHED_COLUMNS).exceptAll(expected).count() == 0
    assert expected.exceptAll(alerts.select(*schemas.ENRICHED_COLUMNS)).count() == 0
    assert cli.main(["monitor", "--alert-topic", f"{scratch}/alerts", "--checkpoint", f"{scratch}/cp-monitor",
                     "--window", "1 hour", "--available-now"]) == 0
