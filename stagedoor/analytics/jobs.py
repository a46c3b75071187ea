"""Analytics jobs that run on the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagedoor.analytics import audience, estimates, fans, network, shows, songs
from stagedoor.analytics.enrichment import enrich_events
from stagedoor.analytics.mentions import find_song_mentions
from stagedoor.models.events import EVENT_FEEDS
from stagedoor.models.identity import distinct_events, event_spans
from stagedoor.models.jobs import (
    performance_profiles,
    show_profiles,
    song_profiles,
    user_profiles,
)
from stagedoor.sources.tables import read_raw_table, read_typed_feed, read_typed_feeds
from stagedoor.storage.commits import CommitFolder
from stagedoor.storage.scratch import write_and_reload, create_scratch_folder


def enriched_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide table of deduplicated events enriched with fan, show, performance and song properties."""
    events = distinct_events(
        *read_typed_feeds(spark, data_dir, *EVENT_FEEDS),
        ["performance_id", "show_id"],
        by_fan=True,
    )
    profiles = (
        model(spark, data_dir)
        for model in (user_profiles, show_profiles, performance_profiles, song_profiles)
    )
    table = CommitFolder(
        spark, output_dir or create_scratch_folder(spark, "enriched-events")
    )
    table.replace(enrich_events(events, *profiles))
    return table.read_latest()


def fan_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fan's total shows, songs, listening time and reviews for profile enrichment."""
    return fans.compute_lifetime_stats(
        *read_typed_feeds(spark, data_dir, "users", "attendance", "metadata", "reviews")
    )


def fan_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs each fan has heard most often."""
    return fans.get_top_songs(
        *read_typed_feeds(spark, data_dir, "attendance", "metadata")
    )


def fan_unheard_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played songs that each fan has never heard live."""
    return fans.find_unheard_songs(
        *read_typed_feeds(spark, data_dir, "attendance", "metadata")
    )


def fan_song_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs each fan heard for the first time at each show they attended."""
    return fans.count_first_heard_songs(
        *read_typed_feeds(spark, data_dir, "attendance", "metadata")
    )


def fan_venue_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fan's shows per venue and flag their favourite venue."""
    return fans.count_venue_visits(
        *read_typed_feeds(spark, data_dir, "attendance", "venues")
    )


def fan_show_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fan's streaks of consecutive shows attended."""
    return fans.find_attendance_streaks(
        *read_typed_feeds(spark, data_dir, "attendance", "shows")
    )


def fan_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance each fan has travelled between shows."""
    return fans.compute_travel_distance(
        *read_typed_feeds(spark, data_dir, "attendance", "metadata")
    )


def fan_rarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rarest performance each fan saw and count those they saw that have jam notes."""
    return fans.compute_rarity_stats(
        *read_typed_feeds(spark, data_dir, "attendance", "performances", "notes")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each yearly cohort of new fans that returned in each later year."""
    return audience.cohort_retention(read_typed_feed(spark, data_dir, "attendance"))


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from signing up to attending a show to reviewing it."""
    return audience.signup_funnel(
        *read_typed_feeds(spark, data_dir, "users", "attendance", "reviews")
    )


def event_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct fans by event name and era, with all subtotals."""
    return audience.event_segmentation(
        event_spans(*read_typed_feeds(spark, data_dir, *EVENT_FEEDS))
    )


def rolling_active_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct fans in the 365-day window ending on each show date."""
    return audience.rolling_active_fans(read_typed_feed(spark, data_dir, "attendance"))


def attendance_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance by era on a one-degree latitude/longitude grid."""
    return audience.aggregate_by_geo_grid(
        *read_typed_feeds(spark, data_dir, "attendance", "metadata")
    )


def annotation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attendance and sign-ups in the 90 days before and after each timeline annotation."""
    timeline = read_raw_table(spark, data_dir, "annotations")
    return audience.annotation_impact(
        timeline, *read_typed_feeds(spark, data_dir, "attendance", "users")
    )


def show_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each show's audience size, audience rank and ratings."""
    return shows.build_scorecard(
        *read_typed_feeds(spark, data_dir, "shows", "attendance", "reviews")
    )


def top_reviews_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring reviews of each show."""
    return shows.get_top_reviews(read_typed_feed(spark, data_dir, "reviews"))


def show_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each show, find the five other shows with the largest audience overlap."""
    return shows.compute_audience_overlap(
        read_typed_feed(spark, data_dir, "attendance")
    )


def venue_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renamed venues to a canonical id and count distinct fans across all aliases."""
    return shows.resolve_venue_aliases(
        *read_typed_feeds(spark, data_dir, "venues", "attendance")
    )


def song_reach_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hearings by song and era, joining through the profiles as the destination does."""
    feeds = read_typed_feeds(spark, data_dir, "attendance", "shows", "metadata")
    return songs.compute_reach_by_era(
        *feeds, performance_profiles(spark, data_dir), song_profiles(spark, data_dir)
    )


def review_song_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs that each review names, and whether they were played at the reviewed show."""
    return find_song_mentions(
        *read_typed_feeds(spark, data_dir, "reviews", "songs", "performances")
    )


def song_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song-to-song transitions and the fans who heard each one."""
    return songs.count_song_transitions(
        *read_typed_feeds(spark, data_dir, "performances", "attendance")
    )


def track_tag_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tagged tracks and the fans who heard them, by listener tag and year."""
    return songs.compute_tag_exposure(
        *read_typed_feeds(spark, data_dir, "metadata", "attendance")
    )


def touring_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fans who attend nearly the same shows."""
    return network.touring_circles(read_typed_feed(spark, data_dir, "attendance"))


def approx_similar_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of regular fans with similar attendance histories without comparing every pair."""
    return network.similar_fans(read_typed_feed(spark, data_dir, "attendance"))


def fan_show_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fans and shows by centrality in the attendance graph."""
    return network.fan_show_rank(read_typed_feed(spark, data_dir, "attendance"))


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct fans who have heard each song live."""
    return estimates.estimate_song_listeners(
        *read_typed_feeds(spark, data_dir, "attendance", "metadata")
    )


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one small sketch per month, then estimate distinct fans per year and overall from the sketches alone."""
    monthly_sketches = estimates.monthly_reach(
        read_typed_feed(spark, data_dir, "attendance")
    )
    return estimates.estimate_reach_rollup(
        write_and_reload(
            monthly_sketches, create_scratch_folder(spark, "monthly-reach")
        )
    )


def approx_listening_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of live listening time per fan in each era."""
    return estimates.estimate_listening_percentiles(
        *read_typed_feeds(spark, data_dir, "attendance", "metadata")
    )
