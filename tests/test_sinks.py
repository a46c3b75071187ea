from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id, udf

from stagedoor.operators.combine import create_small_dataframe
from stagedoor.sinks import capped_files
from stagedoor.sinks.capped_files import MIB, write_capped
from stagedoor.sinks.exports import export_sized, replace_export, write_json_lines
from stagedoor.sinks.jobs import export_sized_files
from stagedoor.storage import files
from stagedoor.storage.commits import CURRENT_POINTER_FILE
from tests.support import to_sorted_rows


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_exported_files_hold_contiguous_ranges_near_target_size(spark, data_root):
    target_mib = 0.02
    exported_df = export_sized_files(spark, f"{data_root}/sf0.01", target_mib)
    paths = [local(path) for path in exported_df.inputFiles()]
    row_ranges = sorted(pq.read_table(path)["row_no"].to_pylist() for path in paths)
    assert [row_no for row_range in row_ranges for row_no in row_range] == list(
        range(1, exported_df.count() + 1)
    )
    assert (
        0.5 * target_mib * MIB
        < max(path.stat().st_size for path in paths)
        <= 2 * target_mib * MIB
    )


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_oversized_files_are_split_without_changing_values(
    spark, tmp_path, file_format
):
    long_text_expr = """concat_ws('"\n', transform(sequence(1, 8), n -> sha2(string(id * 9 + n), 256)))"""
    text_col = expr(
        f"CASE WHEN id >= 500 THEN {long_text_expr} WHEN id % 2 = 0 THEN '' END"
    )
    df = spark.range(0, 1_000, numPartitions=1).withColumn("text", text_col)
    split_paths = export_sized(df, str(tmp_path / "cut"), file_format, target_mib=0.02)
    unsplit_paths = export_sized(df, str(tmp_path / "whole"), file_format)

    assert max(local(path).stat().st_size for path in split_paths) <= 0.04 * MIB
    assert all(path.endswith(file_format) for path in split_paths)
    options = {
        "header": True,
        "escape": '"',
        "nullValue": "?",
        "multiLine": file_format == "csv",
    }
    reader = spark.read.format(file_format).options(**options)
    assert to_sorted_rows(reader.load(split_paths)) == to_sorted_rows(
        reader.load(unsplit_paths)
    )
    assert reader.load(split_paths).count() == 1_000


def test_filtered_export_is_computed_once_across_all_tasks(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)
    filter_udf = udf(lambda value: udf_calls.add(1) or value % 10 == 0, "boolean")
    df = (
        spark.range(0, 7_000, numPartitions=7)
        .filter(filter_udf("id"))
        .withColumn("task", spark_partition_id())
    )
    paths = export_sized(df, str(tmp_path / "out"), "json", target_mib=0.0005)
    assert len(paths) > 7
    assert udf_calls.value == 7_000
    assert to_sorted_rows(spark.read.json(paths).groupBy("task").count()) == [
        (task, 100) for task in range(7)
    ]


@pytest.mark.parametrize("reachable", [True, False])
def test_job_count_does_not_grow_with_file_count(
    spark, tmp_path, monkeypatch, reachable
):
    # Rows change from highly compressible to incompressible within a single task.
    text_expr = "if(id % 10000 < 7000, repeat('a', 200), concat(sha2(string(id), 512), sha2(string(-id), 512))) AS text"
    df = spark.range(0, 20_000, numPartitions=2).selectExpr("id", text_expr)
    job_counts = []
    sc = spark.sparkContext
    monkeypatch.setattr(capped_files, "tasks_can_open", lambda uri: reachable)
    for target_mib in (1, 0.05):
        sc.setLocalProperty("spark.jobGroup.id", f"{tmp_path}{target_mib}")
        paths = [
            local(path)
            for path in export_sized(
                df, str(tmp_path / str(target_mib)), "parquet", target_mib
            )
        ]
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{tmp_path}{target_mib}"))
        )
        assert max(path.stat().st_size for path in paths) <= 2 * target_mib * MIB
        assert [
            row_id for path in paths for row_id in pq.read_table(path)["id"].to_pylist()
        ] == list(range(20_000))
    assert (
        len(paths) > 20
        and job_counts[0] == job_counts[1]
        and (job_counts[0] == 1 or not reachable)
    )


def test_export_preserves_schema_and_values_including_empty_tables(spark, tmp_path):
    df = spark.sql(
        """SELECT TIMESTAMP_NTZ '0001-01-01 00:00:00.000001' AS `a.b`, TIMESTAMP '2021-11-07 01:30:00Z' AS `at 1`,
            DATE '1500-02-28' AS day, 1.25BD AS price, 1Y AS tiny, X'00FF' AS raw, double('inf') AS far,
            array(named_struct('x', array(1, null)), null) AS nested, map('k', 1) AS lookup, INTERVAL 3 HOUR AS pause"""
    )
    for name, expected_df in (("filled", df), ("empty", df.filter("false"))):
        actual_df = spark.read.parquet(*export_sized(expected_df, str(tmp_path / name)))
        assert actual_df.dtypes == expected_df.dtypes
        assert to_sorted_rows(
            actual_df.selectExpr("to_json(struct(*))")
        ) == to_sorted_rows(expected_df.selectExpr("to_json(struct(*))"))


def test_files_from_failed_task_attempt_are_removed(spark, tmp_path):
    folder = files.create_unique_folder(spark, str(tmp_path), "draft")
    Path(folder, "part-0000000-00000-lost.parquet").write_text("torn")
    assert len(write_capped(spark.range(0, 10, numPartitions=2), folder)) == 2
    assert spark.read.parquet(folder).count() == 10


def test_export_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError, match="already exists"):
        export_sized(spark.range(3), str(tmp_path))


def test_replace_export_reports_previous_run_as_superseded_and_updates_pointer(
    spark, tmp_path, monkeypatch
):
    previous_export_dir = local(
        replace_export(spark.range(5), str(tmp_path)).paths[0]
    ).parents[1]
    monkeypatch.setattr(files, "_folders_made_here", set())
    assert replace_export(spark.range(3), str(tmp_path)).superseded == [
        str(previous_export_dir)
    ]
    assert (
        spark.read.parquet(
            json.loads((tmp_path / CURRENT_POINTER_FILE).read_text())["folder"]
            + "/parquet"
        ).count()
        == 3
    )


def test_replace_export_deletes_old_export_and_keeps_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    replace_export(spark.range(5), str(tmp_path))
    paths = replace_export(spark.range(3), str(tmp_path), "csv").paths
    assert sorted(tmp_path.rglob("part-*")) == list(map(local, paths))
    assert spark.read.csv(paths, header=True).count() == 3
    assert (tmp_path / "notes.txt").exists()


def test_append_keeps_existing_files_and_writes_explicit_nulls(spark, tmp_path):
    folder = tmp_path / "out"
    write_json_lines(
        create_small_dataframe(spark, [("a\nb",)], "text string"), str(folder)
    )
    original_mtimes = {path: path.stat().st_mtime_ns for path in folder.glob("part-*")}
    write_json_lines(
        create_small_dataframe(spark, [(None,)], "text string"), str(folder)
    )

    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    lines = sorted(
        line for path in folder.glob("part-*") for line in path.read_text().splitlines()
    )
    assert list(map(json.loads, lines)) == [{"text": "a\nb"}, {"text": None}]
