"""Shared fixtures: one local Spark session and the table folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplens-test-")
    session = build_session(
        "shoplens-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": scratch,
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
