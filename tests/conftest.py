"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import tempfile

import pytest

from transitlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="transitlake-tests-")
    session = build_session(
        "transitlake-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "transitlake.work.root": work,
        },
    )
    session.conf.set("transitlake.work.root", work)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session


@pytest.fixture()
def tmp_root(spark):
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("transitlake.work.root"))
