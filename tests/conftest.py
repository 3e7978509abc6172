"""Shared fixtures: one local Spark session and the test data folders.

The folder holding `sf0.001`, `sf0.01` and `sf0.1` comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from vatline.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="vatline-test-checkpoints-")
    session = build_session(
        "vatline-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_root() -> str:
    return f"{data_dir()}/odd"
