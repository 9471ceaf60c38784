"""Scratch data is written to shared storage, and all concurrent actions finish before an error is raised."""

import time
from pathlib import Path

import pytest

from skyledger.parallel import run_concurrently
from skyledger.sources import storage
from skyledger.sources.scratch import materialize, get_shared_dir


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(file_uri.startswith(f"{checkpoint_uri}/") for file_uri in files)


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(get_shared_dir(spark)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)


def test_existing_directory_is_never_registered_for_cleanup(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.create_temp_dir(spark, str(tmp_path))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def run_slow_action() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_action])
    assert completed == ["slow"]
