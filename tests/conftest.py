"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from learnmart.session import build_session


def data_dir(scale: str) -> str:
    """A test-table folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(
        "learnmart-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    return spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
