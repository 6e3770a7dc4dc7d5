"""Tests that intermediate data is stored in the session's shared checkpoint directory."""

from unittest.mock import MagicMock

import pytest

from matinee import runtime
from matinee.operators.skew import MIN_SLICE_ROWS_SETTING


def make_session_without_shared_dir(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file_uri, *_ = runtime.materialize(spark.range(1)).inputFiles()
    assert (
        spark.conf.get(
            "spark.checkpoint.dir", runtime.get_checkpoint_dir(spark)
        ).removeprefix("file:")
        in file_uri
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_session_without_shared_dir(master))


def test_iteration_session_does_not_modify_parent_config(slicing_spark):
    original_conf = slicing_spark.conf.getAll
    session = runtime.iteration_session(slicing_spark, row_count=10**9)
    assert slicing_spark.conf.getAll == original_conf
    assert int(session.conf.get("spark.sql.shuffle.partitions")) == runtime.parallelism(
        slicing_spark
    )
    assert session.conf.get(MIN_SLICE_ROWS_SETTING) == "3"
