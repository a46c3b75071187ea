"""File exports. These never delete files that the current run did not write."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stagedoor.sinks.capped_files import (
    FORMAT_OPTIONS,
    TARGET_FILE_MIB,
    write_capped,
    write_zstd_lines,
)
from stagedoor.storage import files
from stagedoor.storage.commits import CommitFolder
from stagedoor.storage.task_files import tasks_can_open

# Gzip files are not splittable, so limit the number of records per file.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}


class ExportResult(NamedTuple):
    """Paths of the written files and of superseded folders from earlier runs, which their owner may delete."""

    paths: list[str]
    superseded: list[str]


def write_json_lines(df: DataFrame, folder: str, gzipped: bool = False) -> None:
    """Append rows to a folder as JSON Lines, including null fields. Existing files are unchanged."""
    df.write.mode("append").options(
        **FORMAT_OPTIONS["json"], **(_GZIP_WRITE_OPTIONS if gzipped else {})
    ).json(folder)


def write_records(
    records_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Append the serialized JSON in the ``record`` column to a folder as gzipped JSON Lines."""
    writer = (
        records_df.select(*partition_by, "record")
        .write.mode("append")
        .options(**_GZIP_WRITE_OPTIONS)
    )
    writer.partitionBy(*partition_by).text(folder)


def write_records_bulk(records_df: DataFrame, folder: str) -> None:
    """Append records like ``write_records``, using the much faster zstd codec if tasks can access the folder.

    Spark can read zstd-compressed text, but needs Hadoop's native library to write it.
    """
    spark = records_df.sparkSession
    staging_folder = files.create_unique_folder(spark, folder, "_incoming")
    try:
        if tasks_can_open(files.to_uri(spark, staging_folder)):
            for file in write_zstd_lines(records_df, "record", staging_folder):
                files.move(spark, file.path, f"{folder}/{file.name}")
        else:
            write_records(records_df, folder)
    finally:
        files.delete_if_owned(spark, staging_folder)


def export_sized(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    target_mib: float = TARGET_FILE_MIB,
) -> list[str]:
    """Write files of at most twice the target size to a new folder and return their paths.

    Rows are computed and written once, in a single job regardless of the file count (see
    ``write_capped``). The folder becomes visible only after the write completes.
    """
    spark = df.sparkSession
    file_format = file_format.lower()
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    staging_folder = files.create_unique_folder(
        spark, files.get_parent(spark, folder), "_export"
    )
    try:
        write_capped(df, staging_folder, file_format, target_mib)
        files.move(spark, staging_folder, folder)
    finally:
        files.delete_if_owned(spark, staging_folder)
    return [file.path for file in files.list_children(spark, folder)]


def replace_export(
    df: DataFrame,
    root: str,
    file_format: str = "parquet",
    target_mib: float = TARGET_FILE_MIB,
) -> ExportResult:
    """Write a recurring export with ``export_sized``, atomically replacing the previous version."""
    versions = CommitFolder(df.sparkSession, root)
    with versions.replacing() as folder:
        paths = export_sized(df, f"{folder}/{file_format}", file_format, target_mib)
    return ExportResult(paths, versions.superseded())
