"""Audience reach of songs, transitions and tags.

Catalogue data is pre-aggregated by date or show, so fans are joined to aggregates rather than individual tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lead, lit

from stagedoor.functions.labels import era, performance_id, transition
from stagedoor.functions.times import year_of
from stagedoor.functions.values import is_non_empty
from stagedoor.models.recordings import TRACK_KEY, deduplicate_tracks, explode_tracks
from stagedoor.models.visits import compute_exposure, get_fan_show_pairs, visits
from stagedoor.operators.combine import null_safe_join
from stagedoor.operators.survivors import first_per_key
from stagedoor.storage.scratch import materialize


def compute_reach_by_era(
    attendance: DataFrame,
    shows: DataFrame,
    metadata: DataFrame,
    performance_profiles: DataFrame,
    song_profiles: DataFrame,
) -> DataFrame:
    """Count hearings and fans per song and era, joining through the profiles. Unmatched tracks share a null song."""
    by_performance = performance_profiles.filter(is_non_empty("song_id")).groupBy(
        col("distinct_id").alias("performance_id")
    )
    tracks = deduplicate_tracks(metadata).select(
        "show_date", performance_id(*TRACK_KEY).alias("performance_id")
    )
    daily_plays = materialize(
        tracks.distinct()
        .join(
            by_performance.agg(F.min("song_id").alias("song_id")),
            "performance_id",
            "left",
        )
        .groupBy("show_date", "song_id", era("show_date").alias("era"))
        .agg(count("*").alias("times"))
    )
    keys = ["song_id", "era"]
    fan_visits = visits(attendance.join(shows, "showid", "left_semi"))
    attended_plays = daily_plays.join(
        fan_visits.select("show_date").distinct(), "show_date", "left_semi"
    )
    play_counts = attended_plays.groupBy(*keys).agg(
        F.sum("times").alias("performances")
    )
    song_names = song_profiles.groupBy(col("distinct_id").alias("song_id")).agg(
        F.min("name").alias("song_name")
    )
    reach = null_safe_join(
        play_counts, compute_exposure(fan_visits, daily_plays, keys), keys
    ).join(song_names, "song_id", "left")
    return reach.selectExpr(
        *keys, "song_name", "performances", "encounters AS hearings", "fans"
    )


def count_song_transitions(performances: DataFrame, attendance: DataFrame) -> DataFrame:
    """Count song-to-song transitions and the fans who heard them, by song pair and transition type."""
    valid_performances = performances.filter(
        is_non_empty("songid") & col("position").isNotNull()
    )
    setlist_entries = first_per_key(
        valid_performances.select("showid", "position", "songid", "trans_mark"),
        ["showid", "position"],
    )
    pairs = setlist_entries.select(
        col("showid").alias("show_id"),
        col("songid").alias("from_song_id"),
        lead("songid")
        .over(Window.partitionBy("showid").orderBy("position"))
        .alias("to_song_id"),
        transition("trans_mark").alias("transition"),
        lit(1).alias("times"),
    )
    pairs = materialize(pairs.filter("to_song_id IS NOT NULL"))
    keys = ["from_song_id", "to_song_id", "transition"]
    transition_counts = pairs.groupBy(*keys).agg(F.sum("times").alias("times"))
    return transition_counts.join(
        compute_exposure(get_fan_show_pairs(attendance), pairs, keys).drop(
            "encounters"
        ),
        keys,
        "left",
    ).fillna(0)


def compute_tag_exposure(metadata: DataFrame, attendance: DataFrame) -> DataFrame:
    """Count tagged tracks and the fans who heard them, by listener tag and year."""
    tracks = explode_tracks(
        metadata, ["set_name", "position", "slug", "tags"]
    ).withColumnRenamed("date", "show_date")
    track_tags = (
        tracks.select(*TRACK_KEY, explode("tags.name").alias("tag"))
        .filter(is_non_empty("tag"))
        .distinct()
    )
    tag_counts = track_tags.groupBy("show_date", "tag").agg(count("*").alias("times"))
    daily_tags = tag_counts.withColumn("show_year", year_of("show_date"))
    keys = ["tag", "show_year"]
    exposure = compute_exposure(visits(attendance), daily_tags, keys).withColumnRenamed(
        "encounters", "hearings"
    )
    return (
        daily_tags.groupBy(*keys)
        .agg(F.sum("times").alias("tracks"))
        .join(exposure, keys, "left")
        .fillna(0)
    )
