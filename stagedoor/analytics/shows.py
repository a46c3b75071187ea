"""Audience and review analytics for shows and venues. Duplicate rows do not affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
)

from stagedoor.functions.values import is_non_empty
from stagedoor.models.visits import FAN_ID_COLUMN, get_balanced_fan_show_pairs
from stagedoor.operators.combine import union_by_name
from stagedoor.operators.cooccurrence import count_entry_cooccurrences
from stagedoor.operators.distribution import build_histogram, median, with_rank
from stagedoor.operators.graphs import resolve_roots
from stagedoor.operators.survivors import top_per_key
from stagedoor.storage.scratch import materialize
from stagedoor.stores.reviews import get_latest_reviews

# Sentinel alias value for a venue that has no newer name.
NO_ALIAS = "0"


def build_scorecard(
    shows: DataFrame, attendance: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each show's audience size and rank, rating statistics and number of reviewers who attended."""
    activity = union_by_name(
        [
            attendance.selectExpr("showid", "uid", "true AS attended"),
            reviews.selectExpr("showid", "uid", "true AS reviewed"),
        ]
    )
    audience_stats = (
        activity.filter(is_non_empty("uid"))
        .groupBy("showid", "uid")
        .agg(F.max("attended").alias("attended"), F.max("reviewed").alias("reviewed"))
        .groupBy("showid")
        .agg(
            count("attended").alias("fans"),
            expr("count_if(attended AND reviewed) AS attending_reviewers"),
        )
    )
    ratings = reviews.groupBy("showid", "reviewid").agg(F.max("score").alias("rating"))
    review_stats = ratings.groupBy("showid").agg(
        count("*").alias("reviews"), avg("rating").alias("mean_rating")
    )
    median_ratings = (
        build_histogram(ratings, ["showid"], "rating")
        .groupBy("showid")
        .agg(median().alias("median_rating"))
    )

    scorecards = shows.groupBy("showid").agg(F.min("showdate").alias("show_date"))
    for stats in (audience_stats, review_stats, median_ratings):
        scorecards = scorecards.join(stats, "showid", "left")
    scorecards = scorecards.fillna(
        0, ["fans", "reviews", "attending_reviewers"]
    ).selectExpr(
        "showid AS show_id",
        "show_date",
        "fans",
        "reviews",
        "mean_rating",
        "median_rating",
        "attending_reviewers",
    )
    return with_rank(materialize(scorecards), "audience_rank", "fans")


def get_top_reviews(reviews: DataFrame, limit: int = 3) -> DataFrame:
    """Return each show's highest-scoring reviews, using the latest version of each review."""
    scored_reviews = get_latest_reviews(reviews).filter("score IS NOT NULL")
    top_reviews = top_per_key(
        scored_reviews,
        ["showid"],
        [desc("score"), asc_nulls_last("posted_at"), "reviewid"],
        limit,
    )
    return top_reviews.selectExpr(
        "showid AS show_id",
        "place",
        "reviewid AS review_id",
        f"uid AS {FAN_ID_COLUMN}",
        "score AS rating",
        "posted_at",
        "review_text AS review",
    )


def compute_audience_overlap(attendance: DataFrame, limit: int = 5) -> DataFrame:
    """For each show, find the other shows with the largest audience overlap, using exact counts."""
    fan_shows = get_balanced_fan_show_pairs(attendance)
    top_overlaps = top_per_key(
        count_entry_cooccurrences(fan_shows), ["item"], [desc("shared"), "other"], limit
    )
    audience_sizes = fan_shows.groupBy("show_id").count()
    for side in ("item", "other"):
        top_overlaps = top_overlaps.join(
            audience_sizes.toDF(side, f"{side}_fans"), side
        )
    return top_overlaps.selectExpr(
        "item AS show_id",
        "place",
        "other AS other_show_id",
        "shared AS shared_fans",
        "shared / (item_fans + other_fans - shared) AS jaccard",
    )


def resolve_venue_aliases(venues: DataFrame, attendance: DataFrame) -> DataFrame:
    """Follow each venue's alias chain to its canonical id and count distinct fans across all its aliases."""
    venue_ids = venues.select(col("venueid").alias("node")).distinct()
    aliased_venues = venues.filter(
        is_non_empty("alias") & ~col("alias").isin(NO_ALIAS, col("venueid"))
    )
    valid_aliases = aliased_venues.join(venue_ids.toDF("alias"), "alias", "left_semi")
    edges = venue_ids.join(
        valid_aliases.groupBy(col("venueid").alias("node")).agg(
            F.min("alias").alias("next")
        ),
        "node",
        "left",
    )
    resolved = resolve_roots(edges).selectExpr(
        "node AS venue_id", "root AS canonical_id", "hops"
    )

    venue_attendance = (
        attendance.filter(is_non_empty("uid"))
        .selectExpr("uid", "venueid AS venue_id")
        .join(resolved, "venue_id")
    )
    fan_counts = venue_attendance.groupBy("canonical_id").agg(
        count_distinct("uid").alias("site_fans")
    )
    return (
        resolved.join(fan_counts, "canonical_id", "left")
        .select(*resolved.columns, "site_fans")
        .fillna(0)
    )
