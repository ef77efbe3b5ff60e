"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the scale-factor tables (``sf0.001``, ``sf0.01``, ``sf0.1``) and the small
``odd`` copy is given by the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd", 2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from reelframe.session import build_session
    session = build_session("reelframe-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelframe-test-work-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{data_root()}/sf0.001"
