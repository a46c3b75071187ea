"""Data quality jobs for the stored feeds and the models built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagedoor.models.events import EVENT_FEEDS
from stagedoor.models.jobs import performance_profiles, show_profiles, user_profiles
from stagedoor.quality import events, keys, setlists
from stagedoor.sources.origins import StoredFeeds
from stagedoor.sources.tables import read_typed_feed, read_typed_feeds


def feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and keys per feed, distinguishing exact duplicates from conflicting records."""
    return keys.audit_keys(StoredFeeds.in_folder(spark, data_dir).tables)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and orphaned values for each foreign key between feeds."""
    return keys.audit_foreign_keys(StoredFeeds.in_folder(spark, data_dir).tables)


def attendance_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per show, the attendance rows that are dropped or fanned out by the event joins."""
    return events.audit_join_loss(
        *read_typed_feeds(spark, data_dir, "attendance", "shows", "metadata")
    )


def attendance_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attendance dates that differ from the show's, with the correct date and the impact on heard events."""
    return events.suggest_date_repairs(
        *read_typed_feeds(spark, data_dir, "attendance", "shows", "metadata")
    )


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that reference a user, show or performance with no profile."""
    models = {
        "distinct_id": user_profiles,
        "show_id": show_profiles,
        "performance_id": performance_profiles,
    }
    profiles = {
        foreign_key: model(spark, data_dir) for foreign_key, model in models.items()
    }
    return events.profile_coverage(
        *read_typed_feeds(spark, data_dir, *EVENT_FEEDS), profiles
    )


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct attendance records or reviews that share an event id and would be merged by the destination."""
    return events.find_id_collisions(*read_typed_feeds(spark, data_dir, *EVENT_FEEDS))


def lookback_missed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews that arrive too late for the weekly lookback, with delay statistics for sizing the window."""
    return events.count_missed_reviews(read_typed_feed(spark, data_dir, "reviews"))


def setlist_recording_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find song mismatches between setlists and recordings, with the number of users affected."""
    return setlists.find_mismatches(
        *read_typed_feeds(spark, data_dir, "performances", "metadata", "attendance")
    )


def slug_repair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match recorded tracks to setlist songs where the two sources spell the slug differently."""
    return setlists.suggest_slug_repairs(
        *read_typed_feeds(spark, data_dir, "performances", "metadata")
    )
