"""Tests that intermediate results are stored in the shared folder and survive executor loss."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reviewscope.operators.blocks import cached_blocks
from reviewscope.session import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    new_scratch_path,
    get_shared_folder,
)


def make_fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a mock SparkSession on a YARN cluster. The configured paths need not exist."""
    return SimpleNamespace(
        conf=settings, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_cluster_session_uses_configured_shared_folder():
    session = make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session, "index").startswith("hdfs:///shared/index-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_session_requires_shared_folder_setting():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_cluster_session({}))


def test_checkpointed_vectors_are_unchanged_after_executor_loss(spark):
    # The expression is nondeterministic, so recomputing it would change the vectors.
    random_vector = F.expr(
        "array(double(reflect('java.lang.Math', 'random'))) AS vector"
    )
    checkpointed_df = checkpoint(spark.range(100).repartition(4).select(random_vector))
    with cached_blocks(checkpointed_df, 1) as sum_blocks:
        expected = sum_blocks(lambda _, matrix: matrix.sum(axis=0))
        simulate_executor_loss(spark)
        assert sum_blocks(lambda _, matrix: matrix.sum(axis=0)) == expected
