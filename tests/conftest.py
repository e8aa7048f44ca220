"""Shared fixtures: one local Spark session and the table folders.

Table folders come from TEST_DATA_DIR, the folder that holds sf0.001,
sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pulpline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pulpline-tests-")
    session = build_session("local[4]", app_name="pulpline-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")
