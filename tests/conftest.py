"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the small ``odd`` copy with NULLs and repeated rows).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="cohortlens-tests", shuffle_partitions=4,
                            driver_memory="6g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cohortlens-test-")
