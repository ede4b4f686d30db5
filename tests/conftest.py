"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import tempfile

import pytest
from helpers import data_folder

from fleetscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetscope-tests-")
    session = build_session(
        app_name="fleetscope-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": scratch, "spark.sql.streaming.stopTimeout": "60s"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")
