"""Audits for events that are dropped, duplicated, merged or missing a profile. None requires building the events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    when,
)

from stagedoor.functions.labels import performance_id
from stagedoor.functions.times import days_between, year_of
from stagedoor.functions.values import is_non_empty, zero_if_null
from stagedoor.models.event_names import ATTENDED, EVENT_NAMES, HEARD, REVIEWED
from stagedoor.models.multiplicity import compute_event_counts, with_match_counts
from stagedoor.models.recordings import explode_tracks
from stagedoor.operators.combine import create_small_dataframe, union_by_name
from stagedoor.operators.distribution import build_histogram, percentile
from stagedoor.operators.sizing import broadcast_if_small
from stagedoor.operators.survivors import first_per_key
from stagedoor.sources.selection import LOOKBACK_DAYS

# Event properties that reference a profile.
PROFILE_FOREIGN_KEYS = (
    *(
        (event, foreign_key)
        for event in EVENT_NAMES
        for foreign_key in ("distinct_id", "show_id")
    ),
    (HEARD, "performance_id"),
)


def audit_join_loss(
    attendance: DataFrame, shows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Count attendance rows and the events they produce, per show id and join outcome."""
    attendance_counts = attendance.groupBy("showid", "showdate").agg(
        count("*").alias("rows")
    )
    outcome = (
        when(col("listings") == 0, "unknown_show")
        .when(col("showdate").isNull(), "bad_date")
        .when(col("recordings") == 0, "no_recording")
        .when(col("tracks") == 0, "no_tracks")
        .otherwise("complete")
    )
    return (
        with_match_counts(attendance_counts, shows, metadata)
        .groupBy(col("showid").alias("show_id"), outcome.alias("outcome"))
        .agg(
            expr("sum(rows) AS attendance_rows"),
            expr("sum(rows * listings * recordings) AS attend_events"),
            expr("sum(rows * listings * tracks) AS heard_events"),
        )
    )


def suggest_date_repairs(
    attendance: DataFrame, shows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Find attendance dates that are invalid or differ from the show's, with heard counts before and after repair.

    Attendance joins to recordings on its own date, so these rows match no tracks or those of another date.
    Repairs are only suggested for shows listed with a single date.
    """
    show_dates = shows.groupBy("showid").agg(
        F.min("showdate").alias("show_date"), F.max("showdate").alias("latest")
    )
    joined = attendance.join(
        broadcast_if_small(show_dates.filter("show_date = latest")), "showid"
    )
    mismatches = (
        joined.filter("NOT showdate <=> show_date")
        .groupBy("uid", "showid", "showdate", "show_date")
        .count()
    )
    current_counts = with_match_counts(mismatches, shows, metadata).selectExpr(
        "uid",
        "showid",
        "showdate AS claimed_date",
        "show_date AS showdate",
        "count AS claims",
        "count * listings * tracks AS heard_now",
    )
    return with_match_counts(current_counts, shows, metadata).selectExpr(
        "uid AS distinct_id",
        "showid AS show_id",
        "claimed_date",
        "showdate AS show_date",
        "claims",
        "heard_now",
        "claims * listings * tracks AS heard_if_repaired",
    )


def profile_coverage(
    attendance: DataFrame,
    reviews: DataFrame,
    shows: DataFrame,
    metadata: DataFrame,
    profiles: Mapping[str, DataFrame],
) -> DataFrame:
    """Count events with no matching profile, per event and foreign key. ``profiles`` maps each key to its profile model."""
    event_counts = compute_event_counts(attendance, reviews, shows, metadata)
    user_and_show_ids = event_counts.select(
        expr("stack(2, 'distinct_id', uid, 'show_id', showid) AS (link, id)"),
        *EVENT_NAMES,
    )
    tracks = explode_tracks(metadata, ["set_name", "position", "slug"])
    attendance_counts = (
        attendance.join(shows.select("showid"), "showid")
        .groupBy(col("showdate").alias("date"))
        .count()
    )
    performance_ids = tracks.join(attendance_counts, "date").select(
        lit("performance_id").alias("link"),
        performance_id(*tracks.columns).alias("id"),
        col("count").alias(HEARD),
    )
    referenced_ids = (
        union_by_name([user_and_show_ids, performance_ids])
        .groupBy("link", "id")
        .agg(*(F.sum(name).alias(name) for name in EVENT_NAMES))
    )

    profile_ids = union_by_name(
        df.filter(is_non_empty("distinct_id")).select(
            lit(foreign_key).alias("link"), col("distinct_id").alias("id")
        )
        for foreign_key, df in profiles.items()
    )
    joined = referenced_ids.join(
        profile_ids.distinct().withColumn("covered", lit(True)), ["link", "id"], "left"
    )
    is_unmatched = col("covered").isNull()
    coverage = (
        joined.unpivot(["link", "id", "covered"], list(EVENT_NAMES), "event", "rows")
        .filter("rows > 0")
        .groupBy("event", "link")
        .agg(
            F.sum("rows").alias("events"),
            F.sum(when(is_unmatched, col("rows"))).alias("uncovered"),
            count_if(is_unmatched & is_non_empty("id")).alias("missing_profiles"),
        )
    )
    foreign_keys = create_small_dataframe(
        attendance.sparkSession, PROFILE_FOREIGN_KEYS, "event string, link string"
    )
    return foreign_keys.join(coverage, ["event", "link"], "left").fillna(0)


def find_id_collisions(
    attendance: DataFrame, reviews: DataFrame, shows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Find event id collisions caused by a user having multiple shows, or multiple reviews, for one show date."""
    recorded_attendance = attendance.join(
        metadata.select(col("date").alias("showdate")), "showdate", "left_semi"
    )
    sources = union_by_name(
        df.select(
            lit(event).alias("event"),
            "uid",
            "showdate",
            "showid",
            col(id_col).alias("source"),
        )
        for event, df, id_col in (
            (ATTENDED, recorded_attendance, "showid"),
            (REVIEWED, reviews, "reviewid"),
        )
    )
    valid_sources = sources.filter(
        is_non_empty("uid") & col("showdate").isNotNull()
    ).join(shows, "showid", "left_semi")
    source_ids = valid_sources.groupBy("event", "uid", "showdate").agg(
        sort_array(collect_set("source")).alias("ids")
    )
    return source_ids.filter("size(ids) > 1").selectExpr(
        "event",
        "uid AS distinct_id",
        "showdate AS show_date",
        "bigint(size(ids)) AS sources",
        "array_join(ids, ',') AS source_ids",
    )


def count_missed_reviews(
    reviews: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count late-arriving reviews, posted after their show left the lookback window, per posting year."""
    valid_reviews = reviews.select("reviewid", "posted_at", "showdate").dropna()
    delays = first_per_key(valid_reviews, ["reviewid"]).select(
        year_of("posted_at").alias("posted_year"),
        days_between("showdate", "posted_at").alias("delay"),
    )
    return (
        build_histogram(delays, ["posted_year"], "delay")
        .groupBy("posted_year")
        .agg(
            F.sum("rows").alias("reviews"),
            zero_if_null(F.sum(when(col("value") >= lookback_days, col("rows")))).alias(
                "missed"
            ),
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            F.max("value").alias("max_delay"),
        )
    )
