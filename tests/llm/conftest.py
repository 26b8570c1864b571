"""Fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest

from lodgelens.llm import frames


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: with broadcast joins, and with the shuffle joins and partitioning used for a large corpus."""
    if request.param == "shuffled":
        request.getfixturevalue("spread_out")
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)


@pytest.fixture
def tiny_batches(spark):
    """Use a small Arrow batch size so that groups span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
