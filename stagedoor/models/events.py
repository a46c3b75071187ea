"""Event models for fan activity: attending a show, hearing a song and reviewing a show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stagedoor.functions.labels import era, minutes
from stagedoor.functions.times import start_of_day
from stagedoor.models.event_names import (
    ATTENDED,
    REVIEWED,
    review_time,
    visit_insert_id,
)
from stagedoor.models.hearings import (
    ATTENDANCE_FIELDS,
    FAN_SHOW_KEY,
    TYPICAL_SONGS_PER_SHOW,
    SongFanOut,
    get_attendance_versions,
    is_only_version,
)
from stagedoor.operators.combine import union_by_name
from stagedoor.operators.sizing import (
    broadcast_if_small,
    apply_by_group_size,
    repartition_for_fanout,
)

# Input feeds of the three event models, in the argument order of the functions that build all three.
EVENT_FEEDS = ("attendance", "reviews", "shows", "metadata")


def attend_events(
    attendance: DataFrame, shows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return one event per attendance record that matches both a show and a recording."""
    matched = attendance.join(broadcast_if_small(shows.select("showid")), "showid")
    return matched.join(
        broadcast_if_small(get_recorded_shows(metadata)), "showdate"
    ).select(
        lit(ATTENDED).alias("event"),
        col("uid").alias("distinct_id"),
        start_of_day("showdate").alias("time"),
        visit_insert_id(ATTENDED, "uid", "showdate").alias("insert_id"),
        col("showid").alias("show_id"),
        col("venueid").alias("venue_id"),
        "username",
        "latitude",
        "longitude",
        "duration_mins",
        era("showdate").alias("era"),
    )


def review_events(
    reviews: DataFrame, shows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return one event per review that matches a show, whether or not the show was recorded."""
    matched = reviews.join(
        broadcast_if_small(shows.select("showid", "venueid")), "showid"
    )
    return matched.join(
        broadcast_if_small(get_recorded_shows(metadata)), "showdate", "left"
    ).select(
        lit(REVIEWED).alias("event"),
        col("uid").alias("distinct_id"),
        review_time("showdate").alias("time"),
        visit_insert_id(REVIEWED, "uid", "showdate").alias("insert_id"),
        col("showid").alias("show_id"),
        col("venueid").alias("venue_id"),
        col("reviewid").alias("review_id"),
        "username",
        col("score").alias("rating"),
        col("review_text").alias("review"),
        "latitude",
        "longitude",
        "duration_mins",
        era("showdate").alias("era"),
    )


def heard_song_events(
    attendance: DataFrame, shows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return one event per attendance record and recorded track, numbered and timestamped per fan and show."""
    songs = SongFanOut(shows, metadata)

    def fan_out(df: DataFrame, large: bool) -> DataFrame:
        if large:
            return songs.of_floods(get_attendance_versions(df))
        # A task buffers its attendance rows twice, to count and to sort them, but never buffers the song rows.
        repartitioned = repartition_for_fanout(df, *FAN_SHOW_KEY, growth=2)
        versions = get_attendance_versions(repartitioned).withColumn(
            "alone", is_only_version(FAN_SHOW_KEY)
        )
        return songs.of_only_versions(versions.filter("alone")).union(
            songs.of_any_versions(versions.filter("NOT alone"))
        )

    return apply_by_group_size(
        attendance.select(*ATTENDANCE_FIELDS),
        FAN_SHOW_KEY,
        fan_out,
        TYPICAL_SONGS_PER_SHOW,
    )


def build_event_models(
    attendance: DataFrame, reviews: DataFrame, shows: DataFrame, metadata: DataFrame
) -> list[DataFrame]:
    """Build the three event models, in ``EVENT_NAMES`` order."""
    return [
        attend_events(attendance, shows, metadata),
        heard_song_events(attendance, shows, metadata),
        review_events(reviews, shows, metadata),
    ]


def event_log(
    attendance: DataFrame, reviews: DataFrame, shows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Union the three event models by column name, filling missing columns with null."""
    return union_by_name(build_event_models(attendance, reviews, shows, metadata))


def get_recorded_shows(metadata: DataFrame) -> DataFrame:
    """Return the ``showdate``, venue coordinates and duration of each recording."""
    detail_cols = [
        "venue.latitude",
        "venue.longitude",
        minutes("duration").alias("duration_mins"),
    ]
    return metadata.select(col("date").alias("showdate"), *detail_cols)
