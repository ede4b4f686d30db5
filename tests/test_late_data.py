"""Late data in windowed alert metrics, with one file per micro-batch.

Alerts a, b, c, d, e are made up for the test. Windows are 15 minutes,
lateness 10 minutes.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fleetscope.operators import alerts as A
from fleetscope.operators import metrics as M
from fleetscope.plans import streams
from fleetscope.plans.readings import decoded, enriched
from fleetscope.sources.topics import exact_glob, run_to_end

SCHEMA = "event_id string, event_time timestamp, brand_name string, color_name string, speed int, rpm int, gear int, expected_gear int"
T0 = dt.datetime(2026, 3, 1, 0, 0)
BATCHES = [
    [("a", 1), ("b", 2)],
    [("c", 40), ("a", 1)],
    [("d", 41)],
    [("e", 3)],
]


def _stage(spark, folder):
    stamp = 1_700_000_000
    for i, batch in enumerate(BATCHES):
        rows = [(e, T0 + dt.timedelta(minutes=m), "B", "C", 130, 3000, 4, 4) for e, m in batch]
        path = f"{folder}/batch-{i}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(f"{path}/{name}", f"{folder}/in/{i}.parquet")
                os.utime(f"{folder}/in/{i}.parquet", (stamp + 10 * i, stamp + 10 * i))


def _windows(spark, folder, mode, lateness):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(exact_glob(f"{folder}/in"))
    windows = M.alert_windows(stream, "15 minutes", None, ["brand_name"], lateness)
    out = f"{folder}/out-{mode}"
    writer = windows.writeStream.outputMode(mode).option("checkpointLocation", f"{folder}/cp-{mode}")
    if mode == "append":
        writer = writer.format("parquet").option("path", out)
    else:
        writer = writer.foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(out))
    run_to_end(writer)
    return {(r.window_start.minute, r.n_alerts) for r in spark.read.parquet(out).collect()}


def test_append_mode_closes_windows_and_drops_late_alerts(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    os.makedirs(f"{folder}/in")
    _stage(spark, folder)
    assert _windows(spark, folder, "append", "10 minutes") == {(0, 3)}


def test_complete_mode_counts_every_alert(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    os.makedirs(f"{folder}/in")
    _stage(spark, folder)
    assert _windows(spark, folder, "complete", None) == {(0, 4), (30, 2)}


def test_alerts_of_fast_clocks_are_set_aside_with_a_reason(spark, medium):
    received = decoded(spark, medium, with_position=True).select("event_id", "event_time", "kafka_time")
    alerts = A.alerts(enriched(spark, medium)).join(received, ["event_id", "event_time"])
    ahead = alerts.where("event_time > kafka_time + interval 1 minute").select("event_id").distinct()
    expected = {r.event_id for r in ahead.collect()}
    _, set_aside = streams.windows_with_lateness(spark, medium)
    assert expected
    assert {(r.event_id, r.reason) for r in set_aside.collect()} == {(e, "clock_ahead") for e in expected}
