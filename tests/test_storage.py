from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from stagedoor.storage import files, task_files
from stagedoor.storage.commits import CommitFolder
from stagedoor.storage.scratch import create_scratch_folder, shared_folder
from stagedoor.storage.task_files import resolve_uri, tasks_can_open
from tests.support import to_sorted_rows


def test_interrupted_write_is_not_visible_to_readers(spark, tmp_path):
    table = CommitFolder(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(InterruptedError), table.replacing() as folder:
        spark.range(5, 9).write.mode("append").parquet(folder)
        raise InterruptedError
    assert to_sorted_rows(table.read_latest()) == [(0,), (1,)]
    table.append(spark.range(7, 8))
    assert to_sorted_rows(table.read_all(), "id") == [(0,), (1,), (7,)]


def test_replace_deletes_only_commits_from_current_run(spark, tmp_path):
    previous_run_commit = tmp_path / "commit=0000000000-earlier"
    spark.range(1).write.parquet(str(previous_run_commit))
    files.write_json(spark, f"{tmp_path}/_commits/{previous_run_commit.name}", {})
    table = CommitFolder(spark, str(tmp_path))

    table.replace(spark.range(2))
    current_run_commit = Path(table.latest())
    table.replace(spark.range(3))
    files.delete_if_owned(spark, str(tmp_path))
    assert (
        previous_run_commit.exists(),
        current_run_commit.exists(),
        table.read_latest().count(),
    ) == (True, False, 3)


def test_unwritten_table_reads_as_empty_when_schema_is_given(spark, tmp_path):
    table = CommitFolder(spark, str(tmp_path / "new"))
    assert table.read_all("id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read_latest()


def test_move_fails_if_destination_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.move(
            spark,
            files.create_unique_folder(spark, str(tmp_path), "new"),
            str(tmp_path),
        )


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert create_scratch_folder(spark, "test").startswith(shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_task_uris_handle_relative_paths_special_characters_and_unsupported_schemes(
    spark, tmp_path, monkeypatch
):
    folder = files.create_unique_folder(spark, os.path.relpath(tmp_path), "a b%#")
    assert Path(resolve_uri(files.to_uri(spark, folder))[1]).samefile(folder)
    assert tasks_can_open(files.to_uri(spark, folder)) and not tasks_can_open(
        "elsewhere:/folder"
    )
    monkeypatch.setattr(
        task_files, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=str))
    )
    assert resolve_uri("s3a://bucket.example/folder") == "s3://bucket.example/folder"
