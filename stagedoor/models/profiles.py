"""Profiles for the entities that events reference: fans, shows, performances, songs and venues.

A profile's ``email`` is never an address. It holds the subtitle that the destination displays under the name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, concat, desc, lit

from stagedoor.functions import ColumnOrName, column
from stagedoor.functions.labels import (
    format_day_first,
    era,
    format_member_since,
    minutes,
    performance_id,
    format_location,
    transition,
)
from stagedoor.models.recordings import explode_tracks
from stagedoor.operators.ordering import ascending
from stagedoor.operators.survivors import first_per_key, top_per_key

# Fallback name for a show whose location is still incomplete.
UNKNOWN_LOCATION_LABEL = "upcoming"


def user_profiles(users: DataFrame) -> DataFrame:
    """Build one profile per account row."""
    return users.select(
        col("uid").alias("distinct_id"),
        col("username").alias("name"),
        col("date_joined").alias("created"),
        format_member_since("date_joined").alias("email"),
    )


def song_profiles(songs: DataFrame) -> DataFrame:
    """Build one profile per song row, using the dates and play count reported by the source."""
    return songs.selectExpr(
        "songid AS distinct_id",
        "song AS name",
        "artist AS email",
        "debut",
        "times_played",
        "last_played",
        "song AS song_name",
    )


def venue_profiles(venues: DataFrame) -> DataFrame:
    """Build one profile per venue row, without resolving aliases."""
    return venues.select(
        col("venueid").alias("distinct_id"),
        col("venuename").alias("name"),
        concat("city", lit(", "), "state").alias("email"),
        "city",
        "country",
        col("state").alias("region"),
    )


def show_profiles(
    shows: DataFrame, metadata: DataFrame, notes: DataFrame, lean: bool = False
) -> DataFrame:
    """Build one row per recorded show and matching note. Shows without notes have no profile.

    ``lean`` prunes rows before the joins if they cannot rank first for their profile ID.
    """
    recordings = metadata.select(
        col("date").alias("showdate"),
        col("album_cover_url").alias("avatar"),
        minutes("duration").alias("duration_mins"),
        array_size("tracks.position").cast("bigint").alias("num_songs"),
        col("likes_count").alias("likes"),
    )
    show_notes = notes.selectExpr(
        "showid", "reviews", "setlistnotes AS setlist_notes", "soundcheck", "footnote"
    )
    locations = shows.select("showid", "showdate", "venue", "city", "state", "country")
    if lean:
        recordings = first_per_key(recordings, ["showdate"])
        show_notes = first_per_key(show_notes, ["showid"])
        locations = locations.distinct()
    return (
        locations.join(recordings, "showdate")
        .join(show_notes, "showid")
        .select(
            col("showid").alias("distinct_id"),
            coalesce(
                format_location("venue", "city", "state"), lit(UNKNOWN_LOCATION_LABEL)
            ).alias("name"),
            format_day_first("showdate").alias("email"),
            col("showdate").alias("show_date"),
            "city",
            "country",
            col("state").alias("region"),
            *recordings.columns[1:],
            *show_notes.columns[1:],
            era("showdate").alias("era"),
        )
    )


def performance_profiles(
    metadata: DataFrame,
    shows: DataFrame,
    performances: DataFrame,
    notes: DataFrame,
    lean: bool = False,
) -> DataFrame:
    """Join recorded tracks to setlist slots on date and slug, including any jam note for each slot.

    The two sources share no IDs, so a song played twice on the same date matches both of its slots.
    ``lean`` prunes rows before the joins if they cannot rank first for their profile ID.
    """
    tracks = explode_tracks(
        metadata,
        ["set_name", "position", "slug", "title", "duration", "likes_count", "mp3_url"],
        beside=[col("date").alias("showdate"), "album_cover_url", "tour_name"],
    )
    slot_key = ["showdate", "set", "position", "slug"]
    slots = performances.select(
        *slot_key, "showid", "songid", "tourname", "reviews", "gap", "trans_mark"
    )
    jam_notes = notes.select(*slot_key, "jamchart_description")
    locations = shows.select(
        "showdate", "venue", format_location("venue", "city", "state").alias("email")
    )
    display_name = concat("title", lit(" ("), col("showdate").cast("string"), lit(")"))
    if lean:
        # The tour name may come from either source, so include it in the deduplication key on both sides.
        track_key = ["showdate", "set_name", "position", "slug", "tour_name"]
        tracks = _deduplicate_by_key(
            tracks,
            track_key,
            display_name,
            "album_cover_url",
            minutes("duration"),
            "likes_count",
            "mp3_url",
        )
        slots = _deduplicate_by_key(
            slots,
            [*slot_key, "tourname"],
            "reviews",
            "gap",
            "songid",
            "showid",
            transition("trans_mark"),
        )
        jam_notes = first_per_key(jam_notes, slot_key)
        locations = first_per_key(locations, ["showdate"], ["email"])
    slots_with_notes = slots.join(jam_notes, slot_key, "left").drop("set", "position")
    return (
        tracks.join(slots_with_notes, ["showdate", "slug"])
        .join(locations, "showdate")
        .select(
            performance_id("showdate", "set_name", "position", "slug").alias(
                "distinct_id"
            ),
            display_name.alias("name"),
            "email",
            col("album_cover_url").alias("avatar"),
            col("showdate").alias("show_date"),
            coalesce("tour_name", "tourname").alias("tour_name"),
            col("slug").alias("track_slug"),
            col("title").alias("song_name"),
            col("position").alias("track_position"),
            minutes("duration").alias("duration_mins"),
            "set_name",
            col("likes_count").alias("track_likes"),
            col("mp3_url").alias("track_url"),
            "venue",
            "reviews",
            "gap",
            col("songid").alias("song_id"),
            col("showid").alias("show_id"),
            col("jamchart_description").alias("jam_notes"),
            transition("trans_mark").alias("transition"),
            era("showdate").alias("era"),
        )
    )


def latest_jam_notes(performances: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent distinct performance profiles that have a jam note."""
    output_columns = ["distinct_id", "name", "show_date", "jam_notes"]
    with_notes = (
        performances.filter("jam_notes IS NOT NULL").select(*output_columns).distinct()
    )
    sort_order = [desc("show_date"), *ascending("distinct_id", "jam_notes", "name")]
    return top_per_key(with_notes, [], sort_order, limit).select(
        "place", *output_columns
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Keep the first row per key, sorted by the values it contributes to a profile, in profile column order.

    This is safe before a join because the first joined row for a key combines the first row from each side.
    """
    sort_columns = {
        f"_shown_{index}": column(value) for index, value in enumerate(order_by)
    }
    return first_per_key(df.withColumns(sort_columns), keys, list(sort_columns)).drop(
        *sort_columns
    )
