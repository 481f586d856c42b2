"""Tests for staging intermediate results, cloning sessions and running concurrent actions."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyweave import workspace


def mock_session(
    master: str, conf_dir: str | None, current_dir: str | None = None
) -> Mock:
    session = Mock()
    session.conf.get.return_value = conf_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = current_dir
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_session("yarn", None))


@pytest.mark.parametrize("current", [None, "file:/elsewhere/app"])
def test_configured_checkpoint_dir_takes_precedence(current):
    session = mock_session("yarn", "hdfs:///shared", current)
    workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    df, metrics = workspace.run_with_metrics(
        workspace.stage, spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    no_aqe_session = workspace.clone_session(
        spark, {"spark.sql.adaptive.enabled": "false"}
    )
    cloned_session = workspace.clone_session(
        no_aqe_session, {"spark.sql.shuffle.partitions": "3"}
    )
    df = workspace.bind_to_session(cloned_session, spark.range(4))
    assert (
        df.sparkSession is cloned_session
        and df.repartition("id").rdd.getNumPartitions() == 3
    )
    assert (df.count(), workspace.get_shuffle_partitions(spark)) == (4, 8)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
