"""Tests for checkpoint directory resolution, materialization and concurrent step execution."""

from __future__ import annotations

from threading import Event
from types import SimpleNamespace

import pytest

from starmart import workspace


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given config."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_read_from_cluster_config():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.get_checkpoint_dir(session) == "hdfs:///shared"


def test_unset_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_fake_cluster_session({}))


def test_materialize_writes_files_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(10), "numbers").inputFiles()
    checkpoint_dir = workspace.get_checkpoint_dir(spark).removeprefix("file:")
    assert files
    assert all(checkpoint_dir in file for file in files)


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    failure_event, results = Event(), []

    def failing_step():
        failure_event.set()
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up"):
        workspace.run_concurrently(
            spark, failing_step, lambda: results.append(failure_event.wait(10))
        )
    assert results == [True]
