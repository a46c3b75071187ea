"""Utilities for landing folders archived as a table with one row per ``folder``, ``file_name`` and ``line_no``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    asc_nulls_first,
    col,
    count,
    explode,
    floor,
    from_json,
    lit,
    map_entries,
    pmod,
    regexp_replace,
    transform_values,
    when,
)

from stagedoor.functions.json_text import is_json_object, json_type
from stagedoor.functions.values import is_blank
from stagedoor.operators.combine import union_by_name
from stagedoor.operators.sizing import get_shuffle_partitions, repartition_if_small
from stagedoor.sources.csv_files import match_to_headers
from stagedoor.storage import files
from stagedoor.storage.scratch import materialize

LINES_PER_PART = 50_000

# Placeholder header for a CSV file whose first line is missing, so no record is mistaken for the header.
MISSING_HEADER = "unnamed"

_FILE_KEY = ("folder", "file_name")


def restore_files(
    lines_df: DataFrame, root: str, lines_per_piece: int = LINES_PER_PART
) -> list[str]:
    """Restore archived lines to landing folders under an empty ``root`` and return the folder paths.

    Large files are written in parallel as part files. Each CSV part starts with the file's header.
    """
    spark = lines_df.sparkSession
    num_partitions = get_shuffle_partitions(lines_df)
    chunk_id = floor(col("line_no") / lines_per_piece)
    assigned_df = lines_df.select(
        *_FILE_KEY,
        pmod(F.hash(*_FILE_KEY, chunk_id), lit(num_partitions)).alias("task"),
        "line_no",
        "line",
    )

    is_csv = col("file_name").endswith(".csv")
    is_header = is_csv & (col("line_no") == 1)
    headers_df = (
        assigned_df.filter(is_header & ~is_blank("line"))
        .groupBy(*_FILE_KEY)
        .agg(F.min("line").alias("line"))
    )
    part_headers_df = (
        assigned_df.filter(is_csv)
        .select(*_FILE_KEY, "task")
        .distinct()
        .join(headers_df, list(_FILE_KEY), "left")
    )

    parts_df = union_by_name(
        [
            assigned_df.filter(~is_header),
            part_headers_df.fillna({"line": MISSING_HEADER}),
        ]
    )
    sorted_df = parts_df.repartitionById(num_partitions, "task").sortWithinPartitions(
        *_FILE_KEY, asc_nulls_first("line_no")
    )
    sorted_df.select(*_FILE_KEY, "line").write.mode("append").partitionBy(
        *_FILE_KEY
    ).text(root)
    return [entry.path for entry in files.list_children(spark, root)]


def parse_csv_lines_by_header(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse archived CSV records into string columns, matched by name against each file's header.

    Unlike reading the restored files, this preserves each record's folder and line number.
    """
    headers_df = (
        lines_df.filter("line_no = 1")
        .groupBy(*_FILE_KEY)
        .agg(F.min("line").alias("header"), lit(False).alias("crlf"))
    )
    records_df = lines_df.filter("line_no != 1").withColumnRenamed("line", "record")
    return match_to_headers(records_df, headers_df, list(_FILE_KEY), columns).select(
        *_FILE_KEY, "line_no", "values.*"
    )


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Return record counts and first/last seen times per JSON feed, top-level field and value type."""
    json_lines_df = repartition_if_small(
        lines_df.filter(col("file_name").endswith(".json"))
    )
    records_df = json_lines_df.select(
        regexp_replace("file_name", r"\.json\z", "").alias("feed"),
        "landed_at",
        from_json(
            when(is_json_object("line"), col("line")), "map<string, variant>"
        ).alias("values"),
    )
    # Append a null sentinel per record to count both fields and records in one pass.
    field_types = array_distinct(
        map_entries(transform_values("values", lambda _, value: json_type(value)))
    )
    entries_df = records_df.select(
        "feed", "landed_at", explode(array_append(field_types, None)).alias("entry")
    )
    stats_df = materialize(
        entries_df.groupBy(
            "feed", col("entry.key").alias("field"), col("entry.value").alias("kind")
        ).agg(
            count("*").alias("records"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
    )
    feed_counts_df = stats_df.filter("field IS NULL").select(
        "feed", col("records").alias("feed_records")
    )
    field_stats_df = stats_df.filter("field IS NOT NULL").join(feed_counts_df, "feed")
    return field_stats_df.select(
        "feed", "field", "kind", "records", "feed_records", "first_seen", "last_seen"
    )
