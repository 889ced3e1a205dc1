"""Tests for shared directory resolution and concurrent actions."""

from types import SimpleNamespace

import pytest

from sensorframe import workspace


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Build a stub SparkSession with no checkpoint directory set."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.resolve_output_dir(spark, None).startswith("hdfs:///shared/")
    assert spark.sparkContext.chosen == ["hdfs:///shared"]


def test_only_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert workspace.get_shared_dir(make_stub_session("local[2]", {})).startswith(
        str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_stub_session("yarn", {}))


def test_one_failing_action_does_not_stop_the_others(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(True)]
        )
    assert completed
