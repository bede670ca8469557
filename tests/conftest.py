"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import tempfile

import pytest

from tillscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="tillscope-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-tests-"))
    yield session
    session.stop()
