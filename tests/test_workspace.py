"""Test scratch directories and caching for intermediate results."""

from types import SimpleNamespace

import pytest

from streamtally.workspace import cached, materialize, new_scratch_path, get_shared_dir


def mock_session_without_config(master):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=spark_context, conf={})


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "a").startswith(f"{checkpoint_dir}/a-")
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(checkpoint_dir in file for file in files)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_config("yarn"))


def test_local_session_reuses_one_temp_dir():
    session = mock_session_without_config("local[2]")
    assert get_shared_dir(session) == get_shared_dir(session)


def test_cached_unpersists_when_block_raises(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory
