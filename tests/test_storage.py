"""Tests for working directories and Spark session helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tillwatch.session import session_settings, map_concurrently
from tillwatch.storage import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    exists,
    list_names,
    materialize,
    shared_folder,
    temporary_folder,
    tidy_run,
)


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_session_without_shared_dir("yarn"))


def test_shared_folder_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_shared_dir("local[2]")

    folder = shared_folder(session)

    assert Path(folder).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_temporary_folder_is_deleted_on_exception(spark):
    with pytest.raises(KeyError), temporary_folder(spark, "doomed") as folder:
        assert exists(spark, folder)
        raise KeyError

    assert not exists(spark, folder) and exists(spark, shared_folder(spark))


def test_run_cleanup_deletes_only_its_own_intermediate_data(spark):
    before_df = materialize(spark.range(3), "numbers")

    with tidy_run(spark):
        (run_files,) = map_concurrently(
            spark,
            lambda size: materialize(spark.range(size), "numbers").inputFiles(),
            [3],
        )
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
        assert checkpoint(spark.range(3)).count() == 3 and list_names(
            spark, checkpoint_dir
        )
    after_df = checkpoint(materialize(spark.range(3), "numbers"))

    assert run_files and not any(
        exists(spark, path) for path in [*run_files, checkpoint_dir]
    )
    assert before_df.count() == after_df.count() == 3


def test_session_settings_are_restored_on_exit(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.openCostInBytes"]
    original_values = [spark.conf.get(key) for key in keys]

    with session_settings(spark, dict.fromkeys(keys, "77")):
        assert [spark.conf.get(key) for key in keys] == ["77", "77"]

    assert [spark.conf.get(key) for key in keys] == original_values


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [1, 0])
