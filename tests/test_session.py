"""The shared work folder comes from spark.checkpoint.dir."""

from __future__ import annotations

from fleetscope.session import run_folder, work_root


def test_work_root_is_the_checkpoint_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == root.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_each_run_gets_a_new_folder_under_the_root(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(work_root(spark) + "/job/") and b.startswith(work_root(spark) + "/job/")
