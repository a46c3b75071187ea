"""Jobs that build a model from the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagedoor.functions import quoted
from stagedoor.models import events, profiles
from stagedoor.models.event_names import EVENT_WRITE_OPTIONS
from stagedoor.models.identity import distinct_events
from stagedoor.operators.joins import join_all_columns
from stagedoor.operators.sizing import get_large_group_threshold
from stagedoor.sources.tables import read_raw_table, read_typed_feed, read_typed_feeds
from stagedoor.storage.commits import CommitFolder
from stagedoor.storage.scratch import write_and_reload, create_scratch_folder


def attend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'attended show' event per attendance at a known, recorded show."""
    return events.attend_events(
        *read_typed_feeds(spark, data_dir, "attendance", "shows", "metadata")
    )


def heard_song_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one numbered, timestamped 'heard song' event per attendance record and recorded track."""
    return events.heard_song_events(
        *read_typed_feeds(spark, data_dir, "attendance", "shows", "metadata")
    )


def review_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'reviewed show' event per review of a known show."""
    return events.review_events(
        *read_typed_feeds(spark, data_dir, "reviews", "shows", "metadata")
    )


def event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three event models as one table, and return its main columns."""
    all_events = events.event_log(
        *read_typed_feeds(spark, data_dir, *events.EVENT_FEEDS)
    )
    id_columns = ["show_id", "venue_id", "performance_id", "song_number", "review_id"]
    table = write_and_reload(
        all_events,
        output_dir or create_scratch_folder(spark, "event-log"),
        **EVENT_WRITE_OPTIONS,
    )
    return table.select(
        "event", "distinct_id", "time", *id_columns, "rating", "duration_mins", "era"
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and count the model rows that each one represents."""
    properties = ["performance_id", "show_id", "venue_id", "review_id", "username"]
    return distinct_events(
        *read_typed_feeds(spark, data_dir, *events.EVENT_FEEDS), properties
    ).drop("insert_id")


def performance_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for each recorded track that also appears in the setlist."""
    return profiles.performance_profiles(
        *read_typed_feeds(spark, data_dir, "metadata", "shows", "performances", "notes")
    )


def show_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per recorded show and matching note."""
    return profiles.show_profiles(
        *read_typed_feeds(spark, data_dir, "shows", "metadata", "notes")
    )


def song_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for each song."""
    return profiles.song_profiles(read_typed_feed(spark, data_dir, "songs"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for each fan."""
    return profiles.user_profiles(read_typed_feed(spark, data_dir, "users"))


def venue_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for each venue. This model is excluded from the standard run."""
    return profiles.venue_profiles(read_typed_feed(spark, data_dir, "venues"))


def latest_jam_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent performances that have a jam note."""
    return profiles.latest_jam_notes(performance_profiles(spark, data_dir))


def join_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join attendance to user accounts and write the result as a new table."""
    output_dir = output_dir or create_scratch_folder(spark, "tables")
    return join_tables(
        spark, data_dir, "attendance", "users", "uid", "attendees", output_dir
    )


def join_tables(
    spark: SparkSession,
    data_dir: str,
    left: str,
    right: str,
    on: str,
    name: str,
    output_dir: str,
) -> DataFrame:
    """Join two stored tables on a shared column, creating or replacing the table and temp view ``name``."""
    if not all((left, right, on, name)):
        raise ValueError(
            "a join needs both tables, the shared column and a name for the result"
        )
    table = CommitFolder(spark, f"{output_dir}/{name}")
    joined = join_all_columns(
        read_raw_table(spark, data_dir, left),
        read_raw_table(spark, data_dir, right),
        on,
    )
    # Rows for a skewed key compress to very few bytes. Cap the records per file so one task does not read them all.
    table.replace(joined, maxRecordsPerFile=get_large_group_threshold(joined))
    result = table.read_latest()
    result.createOrReplaceTempView(quoted(name))
    return result
