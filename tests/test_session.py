"""Tests for the checkpoint directory used to materialize intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallyhouse.session import materialized, scratch_copy, get_checkpoint_dir


def mock_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    spark_context = Mock(master=master)
    spark_context.getCheckpointDir.side_effect = [None, "file:/chosen/"]
    return SimpleNamespace(sparkContext=spark_context, conf={})


def test_scratch_copy_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with scratch_copy(spark.range(3)) as scratch_df:
        materialized_df = materialized(scratch_df)
        scratch_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.exists() and materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    assert get_checkpoint_dir(session) == "file:/chosen"
    session.sparkContext.setCheckpointDir.assert_called_once()
