"""Landing folders, which hold one ``<feed>.json`` per extracted feed plus any manually added files."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from stagedoor.functions import quoted
from stagedoor.operators.combine import union_by_name
from stagedoor.operators.sizing import has_small_input
from stagedoor.sinks.exports import write_json_lines
from stagedoor.sources.csv_files import infer_types, read_csv_by_header
from stagedoor.sources.feeds import FEEDS, Feed
from stagedoor.sources.json_lines import (
    BAD_LINE_COLUMN,
    filter_valid_rows,
    read_json_lines,
    scan_json_lines,
)
from stagedoor.storage import files

FORMATS = ("json", "csv")
REPORT_SCHEMA = (
    "table_name string, format string, files bigint, row_count bigint, bad_lines bigint"
)

# Files restored from a table of lines are stored in Spark partition folders with this prefix.
_RESTORED_PREFIX = "file_name="
_MANIFEST_FILE = "_landed.json"


@dataclass(frozen=True)
class LandingFolder:
    """The landing folder for one run. Each feed is staged and moved to its final path once fully written."""

    spark: SparkSession
    root: str

    def folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}.json"

    def land(
        self,
        feed: Feed,
        raw_df: DataFrame,
        extra_columns: Sequence[str] = (),
        get_metrics: Callable[[], dict[str, int]] = dict,
    ) -> int:
        """Write the feed's fields and any ``extra_columns`` as JSON Lines, and return the row count.

        ``get_metrics`` is called after the write to add metrics to the manifest. Any previously landed
        version of the feed is moved to a hidden folder. Large feeds are gzipped.
        """
        observation = Observation()
        staging_folder = files.create_unique_folder(self.spark, self.root, "_incoming")
        records_df = raw_df.select(*feed.fields, *extra_columns).observe(
            observation, count("*").alias("rows")
        )
        write_json_lines(
            records_df, staging_folder, gzipped=not has_small_input(raw_df)
        )
        files.write_json(
            self.spark,
            f"{staging_folder}/{_MANIFEST_FILE}",
            observation.get | get_metrics(),
        )
        if self.receipt(feed):
            files.move(
                self.spark,
                self.folder(feed),
                f"{self.root}/_earlier-{uuid.uuid4().hex}",
            )
        files.move(self.spark, staging_folder, self.folder(feed))
        return observation.get["rows"]

    def receipt(self, feed: Feed) -> dict[str, int] | None:
        """Return the feed's manifest (``rows`` and other metrics), or None if the feed has not been landed."""
        return files.read_json(self.spark, f"{self.folder(feed)}/{_MANIFEST_FILE}")

    def raw(self, feed: Feed) -> DataFrame:
        return read_json_lines(self.spark, [self.folder(feed)], feed.schema)


@dataclass(frozen=True)
class LandedTable:
    """A table read from same-named files across landing folders. ``scanned`` includes malformed lines."""

    name: str
    file_format: str
    paths: Sequence[str]
    scanned: DataFrame

    @property
    def rows(self) -> DataFrame:
        return filter_valid_rows(self.scanned)


def list_landed_files(
    spark: SparkSession, folders: Sequence[str]
) -> dict[str, list[str]]:
    """Return the paths in ``folders`` grouped by file name. A path may be a folder of part files."""
    paths_by_name = defaultdict(list)
    for entry in (
        entry for folder in folders for entry in files.list_children(spark, folder)
    ):
        is_restored = entry.name.startswith(_RESTORED_PREFIX)
        paths_by_name[
            (
                unquote(entry.name.removeprefix(_RESTORED_PREFIX))
                if is_restored
                else entry.name
            )
        ].append(entry.path)
    return dict(paths_by_name)


def load_tables(spark: SparkSession, folders: Sequence[str]) -> list[LandedTable]:
    """Load each ``*.json`` and ``*.csv`` in ``folders`` as a typed table named after the file.

    Known feeds use their declared schemas, so an empty feed keeps its columns. Other schemas are inferred.
    """
    tables = []
    for file_name, paths in sorted(list_landed_files(spark, folders).items()):
        name, dot, file_format = file_name.rpartition(".")
        if dot and file_format in FORMATS:
            tables.append(
                LandedTable(
                    name,
                    file_format,
                    paths,
                    _scan(spark, paths, file_format, FEEDS.get(name)),
                )
            )
    return tables


def ingest(spark: SparkSession, folders: Sequence[str]) -> list[LandedTable]:
    """Load the tables in ``folders`` and register each as a temp view, replacing any view of the same name."""
    tables = load_tables(spark, folders)
    for table in tables:
        table.rows.createOrReplaceTempView(quoted(table.name))
    return tables


def build_ingest_report(
    spark: SparkSession, tables: Sequence[LandedTable]
) -> DataFrame:
    """Return one row per table with its counts of files, valid rows and malformed lines."""
    if not tables:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return union_by_name(
        table.scanned.agg(
            lit(table.name).alias("table_name"),
            lit(table.file_format).alias("format"),
            lit(len(table.paths)).cast("bigint").alias("files"),
            (count("*") - count(BAD_LINE_COLUMN)).alias("row_count"),
            count(BAD_LINE_COLUMN).alias("bad_lines"),
        )
        for table in tables
    )


def _scan(
    spark: SparkSession, paths: Sequence[str], file_format: str, feed: Feed | None
) -> DataFrame:
    if file_format == "csv":
        raw_df = read_csv_by_header(spark, paths, list(feed.fields) if feed else None)
        typed_df = feed.typed(raw_df) if feed else infer_types(raw_df)
    elif feed is None:
        return scan_json_lines(spark, paths)
    elif all(files.exists(spark, f"{path}/{_MANIFEST_FILE}") for path in paths):
        typed_df = feed.typed(read_json_lines(spark, paths, feed.schema))
    else:
        return feed.typed(scan_json_lines(spark, paths, feed.schema))
    return typed_df.withColumn(BAD_LINE_COLUMN, lit(None).cast("string"))
