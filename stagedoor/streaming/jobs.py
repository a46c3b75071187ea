"""Jobs that replay the stored tables through a stream over several checkpointed runs and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagedoor.streaming.catalog import STREAMS


def stream_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming attendance and reviews into events, writing each event exactly once."""
    return (
        STREAMS["events"]
        .replay(spark, data_dir)
        .select("event", "distinct_id", "time", "performance_id")
    )


def stream_late_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer attendance that arrives before its show's recording and release it once the recording arrives."""
    return STREAMS["late_recordings"].replay(spark, data_dir)


def stream_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each fan's username history from user lists that arrive out of order."""
    return STREAMS["profile_history"].replay(spark, data_dir)


def stream_new_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims in incoming raw API responses that are not yet in the stored attendance."""
    return STREAMS["new_attendance"].replay(spark, data_dir)


def stream_fan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each fan's visit count and longest gap between visits as claims arrive."""
    return STREAMS["fan_totals"].replay(spark, data_dir)


def stream_review_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the posting count and mean rating per show and week as reviews arrive."""
    return STREAMS["review_weeks"].replay(spark, data_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a running extract by counting requests and failures per feed over sliding windows."""
    return STREAMS["fetch_health"].replay(spark, data_dir)
