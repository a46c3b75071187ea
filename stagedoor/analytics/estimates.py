"""Approximate reach and percentiles from small, mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring,
)

from stagedoor.functions.labels import era
from stagedoor.functions.values import is_non_empty, zero_if_null
from stagedoor.models.recordings import deduplicate_tracks, get_songs_by_date
from stagedoor.models.visits import FAN_ID_COLUMN, collect_fan_dates, visits
from stagedoor.operators.sizing import broadcast_if_small

# 2^14 buckets: at most 16 KiB per sketch, and a standard error below one percent.
SKETCH_BITS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def estimate_song_listeners(attendance: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count each song's hearings exactly and estimate its distinct listeners by merging per-date HLL sketches."""
    fan_visits = collect_fan_dates(attendance).select(
        FAN_ID_COLUMN, explode("dates").alias("show_date")
    )
    daily_sketches = fan_visits.groupBy("show_date").agg(
        count("*").alias("fans"), _hll_sketch(FAN_ID_COLUMN)
    )
    by_song = daily_sketches.join(
        broadcast_if_small(get_songs_by_date(metadata)), "show_date"
    ).groupBy("track_slug")
    return by_song.agg(
        F.sum("fans").alias("hearings"),
        _estimate_union_cardinality().alias("listeners"),
    )


def monthly_reach(attendance: DataFrame) -> DataFrame:
    """Return the attendance row count and an HLL ``sketch`` of fan ids for each ``month``."""
    month = substring(col("showdate").cast("string"), 1, len("yyyy-MM")).alias("month")
    by_month = attendance.filter(
        is_non_empty("uid") & col("showdate").isNotNull()
    ).groupBy(month)
    return by_month.agg(count("*").alias("attendance_rows"), _hll_sketch("uid"))


def estimate_reach_rollup(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct fans per month, per year and overall, using only the monthly sketches."""
    periods = "stack(3, 'month', month, 'year', substring(month, 1, 4), 'all', 'all') AS (level, period)"
    return (
        monthly_sketches.selectExpr(periods, "attendance_rows", "sketch")
        .groupBy("level", "period")
        .agg(
            F.sum("attendance_rows").alias("attendance_rows"),
            _estimate_union_cardinality().alias("fans"),
        )
    )


def estimate_listening_percentiles(
    attendance: DataFrame,
    metadata: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of total listening time per fan in each era."""
    daily_durations = (
        deduplicate_tracks(metadata)
        .groupBy("show_date")
        .agg(zero_if_null(F.sum("duration")).alias("duration"))
    )
    visit_durations = visits(attendance).join(
        broadcast_if_small(daily_durations.withColumn("era", era("show_date"))),
        "show_date",
    )
    totals = visit_durations.groupBy(FAN_ID_COLUMN, "era").agg(
        F.sum("duration").alias("total")
    )
    estimates = percentile_approx(
        "total", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    era_stats = totals.groupBy("era").agg(
        count("*").alias("fans"), estimates.alias("listening_ms")
    )
    labelled_estimates = arrays_zip(
        lit(list(percentiles)).cast("array<bigint>").alias("percentile"), "listening_ms"
    )
    return era_stats.select("era", "fans", inline(labelled_estimates)).select(
        "era", "percentile", "fans", "listening_ms"
    )


def _hll_sketch(column_name: str) -> Column:
    return hll_sketch_agg(column_name, SKETCH_BITS).alias("sketch")


def _estimate_union_cardinality() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
