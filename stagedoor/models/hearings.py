"""Fan out attendance to one event per track, numbered within each fan and show.

The output is roughly 15 times the size of attendance, so it must not be shuffled or sorted.
Identical attendance rows are first aggregated into one version. A fan almost always has a single
version per show, so song numbers can be computed arithmetically from the track index. Groups with
a few distinct versions sort their song rows directly. Heavily skewed groups sort only the versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number

from stagedoor.functions.labels import era, minutes, performance_id
from stagedoor.models.event_names import HEARD, heard_song_insert_id, song_time
from stagedoor.models.multiplicity import count_show_listings
from stagedoor.models.recordings import explode_tracks
from stagedoor.operators.combine import null_safe_join
from stagedoor.operators.ordering import ascending, repeat_rows, with_exclusive_cumsum
from stagedoor.operators.sizing import broadcast_if_small
from stagedoor.storage.scratch import materialize

# Sorting by show first clusters each task's events by show, which greatly improves compression.
FAN_SHOW_KEY = ("showid", "uid")
FAN_DATE_KEY = ("showdate", "uid")
ATTENDANCE_FIELDS = (*FAN_SHOW_KEY, "showdate", "venueid", "username")

TYPICAL_SONGS_PER_SHOW = 15

# These columns, in this order, form the sort key for numbering songs within a fan and show.
_SLOT_COLUMNS = ("position", "performance_id")
_ATTENDANCE_DETAIL_COLUMNS = ("venueid", "username")
_TRACK_DETAIL_COLUMNS = (
    "latitude",
    "longitude",
    "track_slug",
    "song_name",
    "duration_mins",
    "url",
)


def get_attendance_versions(attendance: DataFrame) -> DataFrame:
    """Deduplicate attendance into distinct versions, with each version's row count in ``claims``."""
    return attendance.groupBy(*ATTENDANCE_FIELDS).agg(count("*").alias("claims"))


def is_only_version(keys: Sequence[str]) -> Column:
    return count("*").over(Window.partitionBy(*keys)) == 1


class SongFanOut:
    """Expand attendance versions into 'heard song' events."""

    def __init__(self, shows: DataFrame, metadata: DataFrame):
        self._listings = broadcast_if_small(count_show_listings(shows))
        self._tracks = build_track_attributes(metadata)

    def of_only_versions(self, versions: DataFrame) -> DataFrame:
        """Build events for (fan, show) groups that have exactly one version."""
        track_window = Window.partitionBy("showdate").orderBy(
            *ascending(*_SLOT_COLUMNS, *_TRACK_DETAIL_COLUMNS)
        )
        tracks = self._tracks.withColumn("before", row_number().over(track_window) - 1)
        songs = repeat_rows(self._with_copies(versions), "copy", "copies").join(
            broadcast_if_small(tracks), "showdate"
        )
        return _to_song_events(songs, expr("before * copies + copy"))

    def spans_of_only_versions(self, versions: DataFrame) -> DataFrame:
        """Return the ``events`` count and time range that ``of_only_versions`` would produce per version."""
        track_counts = self._tracks.groupBy("showdate", "era").agg(
            count("*").alias("tracks")
        )
        event_count = expr("copies * tracks")
        return (
            self._with_copies(versions)
            .join(broadcast_if_small(track_counts), "showdate")
            .select(
                lit(HEARD).alias("event"),
                col("uid").alias("distinct_id"),
                "era",
                event_count.alias("events"),
                song_time("showdate", lit(1)).alias("first_time"),
                song_time("showdate", event_count).alias("last_time"),
            )
        )

    def of_any_versions(self, versions: DataFrame) -> DataFrame:
        """Build events for complete (fan, show) groups whose song rows can be sorted in a single task."""
        songs = self._with_copies(versions).join(
            broadcast_if_small(self._tracks), "showdate"
        )
        sort_order = ascending(
            *_SLOT_COLUMNS, *_ATTENDANCE_DETAIL_COLUMNS, *_TRACK_DETAIL_COLUMNS
        )
        with_offsets = with_exclusive_cumsum(
            songs, "before", "copies", FAN_SHOW_KEY, sort_order, large=False
        )
        return _to_song_events(
            repeat_rows(with_offsets, "copy", "copies"), expr("before + copy")
        )

    def of_floods(self, versions: DataFrame) -> DataFrame:
        """Build events for complete, skewed (fan, show) groups with any number of versions and copies.

        A slot is a group of tracks with the same position and performance ID. A song's offset is the sum of the
        events from earlier slots, from earlier versions in this slot, and from this version's earlier tracks in it.
        """
        group_keys = [*FAN_SHOW_KEY, "showdate"]
        sort_order = ascending(*_ATTENDANCE_DETAIL_COLUMNS)
        with_offsets = with_exclusive_cumsum(
            self._with_copies(versions),
            "earlier",
            "copies",
            group_keys,
            sort_order,
            large=True,
        )
        version_offsets = materialize(with_offsets)

        cumulative_window = Window.partitionBy(*FAN_SHOW_KEY).orderBy(
            *ascending(*_SLOT_COLUMNS)
        )
        slot_window = Window.partitionBy(*FAN_SHOW_KEY, *_SLOT_COLUMNS)
        group_totals = version_offsets.groupBy(*group_keys).agg(
            F.sum("copies").alias("audience")
        )
        track_offsets = group_totals.join(
            broadcast_if_small(self._tracks), "showdate"
        ).withColumns(
            {
                "slot_start": F.sum("audience").over(cumulative_window)
                - F.sum("audience").over(slot_window),
                "slot_size": count("*").over(slot_window),
                "before": row_number().over(
                    slot_window.orderBy(*ascending(*_TRACK_DETAIL_COLUMNS))
                )
                - 1,
            }
        )
        copies = repeat_rows(version_offsets, "copy", "copies", large=True)
        songs = null_safe_join(
            copies, broadcast_if_small(materialize(track_offsets)), group_keys
        )
        return _to_song_events(
            songs, expr("slot_start + earlier * slot_size + before * copies + copy")
        )

    def _with_copies(self, versions: DataFrame) -> DataFrame:
        """Filter to known shows and add a ``copies`` count. Duplicate show listings multiply the count."""
        return versions.join(self._listings, "showid").withColumn(
            "copies", expr("claims * listings")
        )


def build_track_attributes(metadata: DataFrame) -> DataFrame:
    """Compute the fan-independent attributes of a 'heard song' event once per track."""
    fields = ["set_name", "position", "slug", "title", "duration", "mp3_url"]
    performance_id_col = performance_id("date", "set_name", "position", "slug")
    return explode_tracks(
        metadata, fields, beside=["date", "venue.latitude", "venue.longitude"]
    ).select(
        col("date").alias("showdate"),
        "set_name",
        "position",
        "latitude",
        "longitude",
        performance_id_col.alias("performance_id"),
        col("slug").alias("track_slug"),
        col("title").alias("song_name"),
        minutes("duration").alias("duration_mins"),
        col("mp3_url").alias("url"),
        era("date").alias("era"),
        song_time("date", lit(1)).alias("show_date"),
        heard_song_insert_id(performance_id_col).alias("insert_id"),
    )


def _to_song_events(songs: DataFrame, song_number: Column) -> DataFrame:
    return songs.withColumns(
        {"song_number": song_number, "time": song_time("showdate", song_number)}
    ).selectExpr(
        f"'{HEARD}' AS event",
        "uid AS distinct_id",
        "show_date",
        "showid AS show_id",
        "venueid AS venue_id",
        "performance_id",
        "username",
        *_TRACK_DETAIL_COLUMNS,
        "era",
        "song_number",
        "time",
        "insert_id",
    )
