"""Tests that checkpoints use the cluster's configured directory, with no local fallback."""

from unittest.mock import MagicMock

import pytest

from forecourt.session import materialise, shared_folder, run_concurrently


def mock_session(master: str, checkpoint_dir: str | None) -> MagicMock:
    spark = MagicMock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = mock_session("yarn", "hdfs:///shared/")
    assert shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_session(master, None))


def test_materialise_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialise(spark.range(3)).rdd.toDebugString()


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
