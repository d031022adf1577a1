"""Tests for the shared checkpoint directory and temporary Spark config overrides."""

from types import SimpleNamespace

import pytest

from webevents.folders import FileSystemClient, materialize, get_checkpoint_dir
from webevents.session import configured


def make_mock_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", {}))


def test_local_session_reuses_default_checkpoint_dir():
    local_session = make_mock_session("local[2]", {})
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_publish_does_not_overwrite_existing_dir(spark, tmp_path):
    for name in ("first/a", "second/b"):
        (tmp_path / name).mkdir(parents=True)
    fs = FileSystemClient(spark, str(tmp_path))
    target = f"{tmp_path}/deep/target"
    assert fs.publish(f"{tmp_path}/first", target)
    assert not fs.publish(f"{tmp_path}/second", target)
    assert fs.names(target) == ["a"]


def test_spark_config_is_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.maxConcurrentOutputFileWriters": 2,
    }
    with pytest.raises(ZeroDivisionError), configured(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["3", "2"]
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
