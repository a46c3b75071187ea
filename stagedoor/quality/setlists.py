"""Reconciliation of setlists and recordings, whose only join keys are the date and song slug."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    levenshtein,
    sequence,
    struct,
    when,
)

from stagedoor.functions.values import is_non_empty
from stagedoor.models.recordings import deduplicate_tracks, get_songs_by_date

MAX_SLUG_EDITS = 4


def find_mismatches(
    performances: DataFrame, metadata: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Find songs whose setlist and recording counts differ, on dates present in both sources."""
    setlist_entries = performances.selectExpr(
        "showdate AS show_date", "slug", "uniqueid"
    )
    join_keys = ["show_date", "slug"]
    setlist_counts = setlist_entries.groupBy(*join_keys).agg(
        count_distinct("uniqueid").alias("setlist_slots")
    )
    track_counts = (
        deduplicate_tracks(metadata)
        .groupBy(*join_keys)
        .agg(count("*").alias("recorded_tracks"))
    )
    common_dates = setlist_entries.select("show_date").intersect(
        metadata.select("date")
    )
    joined = (
        setlist_counts.join(track_counts, join_keys, "full")
        .fillna(0)
        .join(common_dates, "show_date", "left_semi")
    )
    mismatch_type = (
        when(col("recorded_tracks") == 0, "not_recorded")
        .when(col("setlist_slots") == 0, "not_in_setlist")
        .otherwise("count_differs")
    )
    mismatches = joined.filter(
        is_non_empty("slug") & (col("setlist_slots") != col("recorded_tracks"))
    )
    attendance_by_date = attendance.filter(is_non_empty("uid")).groupBy(
        col("showdate").alias("show_date")
    )
    attendee_counts = attendance_by_date.agg(count_distinct("uid").alias("fans"))
    return (
        mismatches.withColumn("problem", mismatch_type)
        .join(attendee_counts, "show_date", "left")
        .fillna(0)
    )


def suggest_slug_repairs(
    performances: DataFrame, metadata: DataFrame, max_edits: int = MAX_SLUG_EDITS
) -> DataFrame:
    """Match each unmatched track slug to the nearest unmatched setlist slug by Levenshtein distance.

    The join only compares slugs from the same date whose lengths differ by at most ``max_edits``.
    """
    join_keys = ["show_date", "slug"]
    recorded_songs = get_songs_by_date(metadata).toDF(*join_keys)
    setlist_songs = (
        performances.filter(is_non_empty("slug"))
        .select("showdate", "slug")
        .toDF(*join_keys)
        .distinct()
    )
    unmatched_tracks = recorded_songs.join(setlist_songs, join_keys, "left_anti").toDF(
        "show_date", "track_slug"
    )
    unmatched_setlist = setlist_songs.join(recorded_songs, join_keys, "left_anti").toDF(
        "show_date", "setlist_slug"
    )

    length = F.length("track_slug")
    probes = unmatched_tracks.withColumn(
        "length", explode(sequence(length - max_edits, length + max_edits))
    )
    pairs = probes.join(
        unmatched_setlist.withColumn("length", F.length("setlist_slug")),
        ["show_date", "length"],
        "left",
    )
    scored = pairs.withColumn(
        "distance", levenshtein("track_slug", "setlist_slug").cast("bigint")
    )
    candidate = when(col("distance") <= max_edits, struct("distance", "setlist_slug"))
    best_matches = scored.groupBy("show_date", "track_slug").agg(
        F.min(candidate).alias("nearest")
    )
    return best_matches.select(
        "show_date", "track_slug", "nearest.setlist_slug", "nearest.distance"
    )
