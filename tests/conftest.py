"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from vigilo.session import build_session, checkpoint_dir


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4,
                      extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-wh-")})
    checkpoint_dir(s, tempfile.mkdtemp(prefix="run-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")
