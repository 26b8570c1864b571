"""Tests that intermediate results use a checkpoint directory shared across the cluster."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from lodgelens.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    ensure_checkpoint_dir,
)


def session(master, conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_paths_are_unique_and_under_configured_dir():
    cluster_session = session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path = new_scratch_path(cluster_session)
    second_path = new_scratch_path(cluster_session)
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/lodgelens_"
    )
    cluster_session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(session(master, {}))


def test_local_mode_creates_checkpoint_dir_when_unset():
    assert Path(ensure_checkpoint_dir(session("local[2]", {}))).is_dir()


def test_only_temporary_checkpoint_dir_is_deleted_at_exit(monkeypatch, tmp_path):
    exit_handlers = []
    monkeypatch.setattr(
        "lodgelens.sources.scratch.atexit", Mock(register=exit_handlers.append)
    )
    ensure_checkpoint_dir(session("local[2]", {CHECKPOINT_SETTING: str(tmp_path)}))
    created_dir = Path(ensure_checkpoint_dir(session("local[2]", {})))
    (created_dir / "table").touch()
    (clean_up,) = exit_handlers
    clean_up()
    assert tmp_path.is_dir() and not created_dir.exists()
