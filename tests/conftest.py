"""Shared fixtures: one local Spark session for the whole run and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from spcflow.session import local_session

    session = local_session("spcflow-tests", cores="4", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    from spcflow.session import release_staged

    release_staged(session)
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    """The smallest scale of the sample tables (sf0.001 under TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
