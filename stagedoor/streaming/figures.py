"""Metrics maintained by Spark's built-in streaming aggregation. Each batch writes only the rows it updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_if,
    when,
    window,
    zip_with,
)

from stagedoor.functions.times import days_between
from stagedoor.functions.values import is_non_empty
from stagedoor.models.visits import FAN_ID_COLUMN, collect_fan_dates
from stagedoor.sources.feeds import ATTENDANCE
from stagedoor.sources.responses import NOT_FOUND, THROTTLED, feed_records, is_usable
from stagedoor.storage.buckets import BUCKET_ROWS
from stagedoor.storage.scratch import materialize
from stagedoor.stores.key_sets import KeySet
from stagedoor.streaming.tables import StreamTable, catch_up


class NewClaims:
    """Tracks claims in raw API responses that are missing from stored attendance, with when and how often each was seen.

    Stored claims are bucketed by show once. Each response covers one show, so a batch reads only a few buckets.
    """

    SCHEMA = f"{FAN_ID_COLUMN} string, show_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, times_seen bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        attendance: DataFrame,
        bucket_rows: int = BUCKET_ROWS,
    ):
        self._table = StreamTable(
            spark, root, self.SCHEMA, key=[FAN_ID_COLUMN, "show_id"]
        )
        self._landed = KeySet(
            attendance.select(*ATTENDANCE.key), f"{root}/landed", "showid", bucket_rows
        )

    def catch_up(self, responses: DataFrame) -> None:
        claims = feed_records(responses, ATTENDANCE).filter(
            is_non_empty("uid") & is_non_empty("showid")
        )
        claim_stats = claims.groupBy("uid", "showid").agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("times_seen"),
        )
        catch_up(claim_stats, self._table.root, self._handle)

    def rows(self) -> DataFrame:
        return self._table.rows()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        new_claims = self._landed.lacks(materialize(batch))
        self._table.write(
            new_claims.withColumnsRenamed({"uid": FAN_ID_COLUMN, "showid": "show_id"}),
            batch_id,
        )


class FanTotals:
    """Tracks each fan's visit count and longest gap. State holds all their visit dates, so a late claim can split a gap."""

    SCHEMA = f"{FAN_ID_COLUMN} string, visits bigint, first_visit date, last_visit date, longest_break_days bigint"

    def __init__(self, spark: SparkSession, root: str):
        self._table = StreamTable(spark, root, self.SCHEMA, key=[FAN_ID_COLUMN])

    def catch_up(self, attendance: DataFrame) -> None:
        next_dates = F.slice("dates", 2, array_size("dates"))
        totals = collect_fan_dates(attendance).select(
            FAN_ID_COLUMN,
            array_size("dates").cast("bigint").alias("visits"),
            array_min("dates").alias("first_visit"),
            array_max("dates").alias("last_visit"),
            array_max(zip_with("dates", next_dates, days_between)).alias(
                "longest_break_days"
            ),
        )
        self._table.follow(totals)

    def rows(self) -> DataFrame:
        return self._table.rows()


class FetchHealth:
    """Counts responses by outcome for each feed, over sliding windows of fetch time."""

    OUTCOMES = ("good", "not_found", "throttled", "failed")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "15 minutes",
        slide_duration: str = "5 minutes",
    ):
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("responses", *self.OUTCOMES)
        )
        schema = f"feed string, window_start timestamp_ntz, {counts_ddl}"
        self._table = StreamTable(spark, root, schema, key=["feed", "window_start"])
        self._window = window("fetched_at", length, slide_duration)

    def catch_up(self, responses: DataFrame) -> None:
        outcome = (
            when(is_usable(), "good")
            .when(col("status") == NOT_FOUND, "not_found")
            .when(col("status") == THROTTLED, "throttled")
            .otherwise("failed")
        )
        counts = (
            count_if(col("outcome") == name).alias(name) for name in self.OUTCOMES
        )
        classified = responses.select("feed", "fetched_at", outcome.alias("outcome"))
        windowed_counts = classified.groupBy("feed", self._window).agg(
            count("*").alias("responses"), *counts
        )
        self._table.follow(
            windowed_counts.withColumn("window_start", col("window.start")).drop(
                "window"
            )
        )

    def rows(self) -> DataFrame:
        return self._table.rows()
