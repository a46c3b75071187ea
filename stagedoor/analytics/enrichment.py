"""Enrich events with profile properties, using the same join keys as the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stagedoor.delivery.records import deduplicate_profiles
from stagedoor.functions.values import is_non_empty
from stagedoor.operators.sizing import has_small_input
from stagedoor.session import run_in_parallel
from stagedoor.storage.scratch import materialize

_EVENT_COLUMNS = ["event", "distinct_id", "time", "performance_id", "show_id"]


def enrich_events(
    events: DataFrame,
    fans: DataFrame,
    shows: DataFrame,
    performances: DataFrame,
    songs: DataFrame,
) -> DataFrame:
    """Left-join events that have a fan id and a time to the four profile models. Missing profiles yield nulls.

    Songs are joined to performances first, and each lookup is materialized so its actual size determines whether
    to broadcast it. Larger lookups use a shuffle hash join to avoid sorting the events.
    """

    def build_lookup(profiles: DataFrame, join_key: str, *columns: str) -> DataFrame:
        return deduplicate_profiles(profiles).selectExpr(
            f"distinct_id AS {join_key}", *columns
        )

    song_lookup = build_lookup(
        songs, "song_id", "name AS song_name", "email AS song_artist"
    )
    performance_lookup = build_lookup(
        performances, "performance_id", "song_id", "set_name", "gap", "transition"
    )
    lookups = [
        build_lookup(fans, "distinct_id", "name AS fan_name", "created AS fan_created"),
        build_lookup(
            shows,
            "show_id",
            "name AS show_name",
            "country AS show_country",
            "likes AS show_likes",
        ),
        performance_lookup.join(song_lookup, "song_id", "left").select(
            *performance_lookup.columns, *song_lookup.columns[1:]
        ),
    ]
    enriched = events.filter(
        is_non_empty("distinct_id") & col("time").isNotNull()
    ).select(*_EVENT_COLUMNS)
    for lookup in run_in_parallel(events.sparkSession, materialize, lookups):
        join_hint = "broadcast" if has_small_input(lookup) else "shuffle_hash"
        enriched = enriched.join(lookup.hint(join_hint), lookup.columns[0], "left")
    return enriched.select(
        *_EVENT_COLUMNS, *(name for table in lookups for name in table.columns[1:])
    )
