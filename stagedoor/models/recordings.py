"""Flatten the nested recording documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, struct

from stagedoor.functions import ColumnOrName
from stagedoor.functions.geo import has_valid_coordinates
from stagedoor.functions.values import is_non_empty

TRACK_KEY = ("show_date", "set_name", "position", "slug")


def explode_tracks(
    metadata: DataFrame,
    fields: Sequence[str],
    beside: Sequence[ColumnOrName] = ("date",),
) -> DataFrame:
    """Return one row per track with the given track ``fields`` and the recording-level columns in ``beside``.

    Zipping the per-field arrays enables nested column pruning; exploding ``tracks``
    directly would read every track field.
    """
    arrays = (col(f"tracks.{name}").alias(name) for name in fields)
    return metadata.select(*beside, inline(arrays_zip(*arrays)))


def deduplicate_tracks(metadata: DataFrame) -> DataFrame:
    """Deduplicate tracks across recordings by ``TRACK_KEY``, keeping the maximum ``duration``."""
    tracks = explode_tracks(
        metadata, ["set_name", "position", "slug", "duration"]
    ).withColumnRenamed("date", "show_date")
    return tracks.groupBy(*TRACK_KEY).agg(F.max("duration").alias("duration"))


def get_songs_by_date(metadata: DataFrame) -> DataFrame:
    """Return distinct pairs of ``show_date`` and non-empty ``track_slug``."""
    slugs = explode_tracks(metadata, ["slug"]).filter(is_non_empty("slug"))
    return slugs.selectExpr("date AS show_date", "slug AS track_slug").distinct()


def get_locations_by_date(metadata: DataFrame) -> DataFrame:
    """Return valid coordinates per ``show_date`` as ``place``, taking the minimum by latitude, then longitude."""
    coordinates = struct("venue.latitude", "venue.longitude")
    with_coordinates = metadata.filter(has_valid_coordinates(col("venue")))
    return with_coordinates.groupBy(col("date").alias("show_date")).agg(
        F.min(coordinates).alias("place")
    )
