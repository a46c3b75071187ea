"""Compute event counts per source row by multiplying join match counts, without building the events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from stagedoor.models.event_names import ATTENDED, HEARD, REVIEWED
from stagedoor.operators.combine import union_by_name


def count_show_listings(shows: DataFrame) -> DataFrame:
    """Count the rows per ``showid`` as ``listings``."""
    return shows.groupBy("showid").agg(count("*").alias("listings"))


def with_match_counts(
    df: DataFrame, shows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Add counts of matching ``listings`` by showid, and of ``recordings`` and ``tracks`` by showdate."""
    recording_counts = metadata.groupBy(col("date").alias("showdate")).agg(
        count("*").alias("recordings"),
        F.sum(array_size("tracks.position")).alias("tracks"),
    )
    joined = df.join(count_show_listings(shows), "showid", "left").join(
        recording_counts, "showdate", "left"
    )
    return joined.fillna(0, ["listings", "recordings", "tracks"])


def compute_event_counts(
    attendance: DataFrame, reviews: DataFrame, shows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return ``uid``, ``showid``, ``showdate`` and a count per event name for each attendance and review row."""
    key_columns = ["uid", "showid", "showdate"]
    combined = union_by_name(
        [
            attendance.selectExpr(*key_columns, "1 AS seat"),
            reviews.selectExpr(*key_columns, "0 AS seat"),
        ]
    )
    return with_match_counts(combined, shows, metadata).selectExpr(
        *key_columns,
        f"seat * listings * recordings AS `{ATTENDED}`",
        f"seat * listings * tracks AS `{HEARD}`",
        f"(1 - seat) * listings * greatest(recordings, 1) AS `{REVIEWED}`",
    )
