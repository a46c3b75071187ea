"""Readers for the source tables, each stored as ``<name>.parquet``: nine feeds and three auxiliary tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stagedoor.sources.feeds import FEEDS
from stagedoor.sources.selection import resolve_cutoff

# By default, jobs that read the stored tables use the extract date as the current date.
EXTRACT_DATE = date(2025, 1, 2)
LAST_CUTOFF = resolve_cutoff(today=EXTRACT_DATE)

ANNOTATION_SCHEMA = "message string, context string, date string"
RESPONSE_SCHEMA = "response_id bigint, feed string, request_key string, fetched_at timestamp_ntz, status int, body string"
LANDED_LINE_SCHEMA = "line_id bigint, folder string, file_name string, landed_at timestamp_ntz, line_no bigint, line string"

SCHEMAS = {
    **{name: feed.schema for name, feed in FEEDS.items()},
    "annotations": ANNOTATION_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "landing_lines": LANDED_LINE_SCHEMA,
}


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its raw source values."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known are {', '.join(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_typed_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed and parse its dates, timestamps and numbers into the types that models and reports expect."""
    return FEEDS[name].typed(read_raw_table(spark, data_dir, name))


def read_typed_feeds(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return [read_typed_feed(spark, data_dir, name) for name in names]
