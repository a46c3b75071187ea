"""Per-fan analytics: songs, venues, attendance streaks and travel distance. Duplicate rows do not affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    flatten,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
)

from stagedoor.functions.geo import haversine_km
from stagedoor.functions.values import is_non_empty, zero_if_null
from stagedoor.models.hearings import TYPICAL_SONGS_PER_SHOW
from stagedoor.models.recordings import (
    deduplicate_tracks,
    get_locations_by_date,
    get_songs_by_date,
)
from stagedoor.models.visits import (
    FAN_ID_COLUMN,
    get_fan_show_pairs,
    visits,
    join_occurrences,
)
from stagedoor.operators.ordering import with_exclusive_cumsum
from stagedoor.operators.sizing import broadcast_if_small, repartition_for_fanout
from stagedoor.operators.survivors import nulls_last, top_per_key
from stagedoor.storage.scratch import materialize


def compute_lifetime_stats(
    users: DataFrame, attendance: DataFrame, metadata: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each account's visits, songs, listening time and reviews. Tracks are pre-aggregated by date."""
    daily_stats = (
        deduplicate_tracks(metadata)
        .groupBy("show_date")
        .agg(
            count("*").alias("tracks"),
            collect_set(when(is_non_empty("slug"), col("slug"))).alias("songs"),
            F.sum("duration").alias("duration"),
        )
    )
    listening_stats = (
        visits(attendance)
        .join(daily_stats, "show_date", "left")
        .groupBy(FAN_ID_COLUMN)
        .agg(
            count("*").alias("visits"),
            F.min("show_date").alias("first_visit"),
            F.max("show_date").alias("last_visit"),
            F.sum("tracks").alias("tracks_heard"),
            array_size(array_distinct(flatten(collect_list("songs"))))
            .cast("bigint")
            .alias("songs_heard"),
            F.sum("duration").alias("listening_ms"),
        )
    )
    review_counts = reviews.groupBy(col("uid").alias(FAN_ID_COLUMN)).agg(
        count_distinct("reviewid").alias("reviews")
    )
    accounts = (
        users.filter(is_non_empty("uid"))
        .select(col("uid").alias(FAN_ID_COLUMN))
        .distinct()
    )
    return (
        accounts.join(listening_stats, FAN_ID_COLUMN, "left")
        .join(review_counts, FAN_ID_COLUMN, "left")
        .fillna(0)
    )


def get_top_songs(
    attendance: DataFrame, metadata: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each fan's top songs, ranked by the number of dates on which they heard them."""
    song_counts = (
        join_occurrences(visits(attendance), get_songs_by_date(metadata))
        .groupBy(FAN_ID_COLUMN, "track_slug")
        .agg(
            count("*").alias("times_heard"),
            F.min("show_date").alias("first_heard"),
            F.max("show_date").alias("last_heard"),
        )
    )
    top_songs = top_per_key(
        song_counts, [FAN_ID_COLUMN], [desc("times_heard"), "track_slug"], limit
    )
    return top_songs.select(FAN_ID_COLUMN, "place", *song_counts.columns[1:])


def find_unheard_songs(
    attendance: DataFrame, metadata: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the most played songs that each fan has never heard.

    Avoids a cross join with the full catalogue: if a fan has heard n songs, at least
    ``limit`` of the top n + ``limit`` songs must be unheard.
    """
    by_song = get_songs_by_date(metadata).groupBy("track_slug")
    play_counts = by_song.agg(
        count("*").alias("dates_played"), collect_list("show_date").alias("dates")
    )
    ranked_songs = with_exclusive_cumsum(
        play_counts, "rank", lit(1), [], [desc("dates_played"), "track_slug"]
    )
    plays = ranked_songs.select("rank", explode("dates").alias("show_date"))
    ranks_by_date = plays.groupBy("show_date").agg(collect_list("rank").alias("ranks"))

    by_fan = (
        visits(attendance)
        .join(ranks_by_date, "show_date", "left")
        .groupBy(FAN_ID_COLUMN)
    )
    heard = by_fan.agg(array_distinct(flatten(collect_list("ranks"))).alias("heard"))
    unheard_ranks = array_except(
        sequence(lit(0).cast("bigint"), array_size("heard") + limit), "heard"
    )
    top_unheard = heard.select(
        FAN_ID_COLUMN,
        posexplode(F.slice(unheard_ranks, 1, limit)).alias("index", "rank"),
    )
    place = (col("index") + 1).cast("bigint").alias("place")
    return top_unheard.join(broadcast_if_small(ranked_songs), "rank").select(
        FAN_ID_COLUMN, place, "track_slug", "dates_played"
    )


def count_first_heard_songs(attendance: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count the songs a fan heard for the first time at each visit, with a running total of distinct songs."""
    fan_visits = visits(attendance)
    songs_by_date = get_songs_by_date(metadata)
    hearings = join_occurrences(fan_visits, songs_by_date)
    first_hearings = hearings.groupBy(FAN_ID_COLUMN, "track_slug").agg(
        F.min("show_date").alias("show_date")
    )
    new_song_counts = first_hearings.groupBy(FAN_ID_COLUMN, "show_date").agg(
        count("*").alias("new_songs")
    )
    daily_song_counts = songs_by_date.groupBy("show_date").agg(
        count("*").alias("songs")
    )

    all_visits = fan_visits.withColumn("new_songs", lit(0)).unionByName(new_song_counts)
    all_visits = repartition_for_fanout(
        all_visits, FAN_ID_COLUMN, growth=TYPICAL_SONGS_PER_SHOW
    )
    per_visit = all_visits.groupBy(FAN_ID_COLUMN, "show_date").agg(
        F.sum("new_songs").alias("new_songs")
    )
    window = (
        Window.partitionBy(FAN_ID_COLUMN)
        .orderBy("show_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = per_visit.withColumns(
        {
            "visit_no": count("*").over(window),
            "collected": F.sum("new_songs").over(window),
        }
    )
    return running_totals.join(daily_song_counts, "show_date", "left").select(
        FAN_ID_COLUMN,
        "show_date",
        "visit_no",
        zero_if_null("songs").alias("songs"),
        "new_songs",
        "collected",
    )


def count_venue_visits(attendance: DataFrame, venues: DataFrame) -> DataFrame:
    """Count each fan's shows per venue and flag exactly one venue as their favourite."""
    venue_visits = (
        attendance.filter(is_non_empty("uid") & is_non_empty("venueid"))
        .groupBy(col("uid").alias(FAN_ID_COLUMN), col("venueid").alias("venue_id"))
        .agg(
            count_distinct("showid").alias("shows"),
            F.min("showdate").alias("first_visit"),
            F.max("showdate").alias("last_visit"),
        )
    )
    # Each window partition has one row per venue, regardless of how many attendance records the fan has.
    rank_window = Window.partitionBy(FAN_ID_COLUMN).orderBy(
        desc("shows"), desc_nulls_last("last_visit"), "venue_id"
    )
    flagged = venue_visits.withColumn("favourite", row_number().over(rank_window) == 1)
    venue_names = venues.groupBy(col("venueid").alias("venue_id")).agg(
        F.min("venuename").alias("venue_name")
    )
    return flagged.join(venue_names, "venue_id", "left").select(
        FAN_ID_COLUMN, "venue_id", "venue_name", *flagged.columns[2:]
    )


def find_attendance_streaks(attendance: DataFrame, shows: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive show dates attended by each fan."""
    dates = shows.select(col("showdate").alias("show_date")).distinct().dropna()
    calendar = with_exclusive_cumsum(dates, "entry", lit(1), [], ["show_date"])
    # Gaps and islands: the calendar index minus the fan's row number is constant within a streak.
    streak_id = col("entry") - row_number().over(
        Window.partitionBy(FAN_ID_COLUMN).orderBy("entry")
    )
    indexed_visits = visits(attendance).join(broadcast_if_small(calendar), "show_date")
    by_streak = indexed_visits.withColumn("missed", streak_id).groupBy(
        FAN_ID_COLUMN, "missed"
    )
    streaks = by_streak.agg(
        F.min("show_date").alias("first_date"),
        F.max("show_date").alias("last_date"),
        count("*").alias("dates"),
    )
    return streaks.filter("dates >= 2").drop("missed")


def compute_travel_distance(attendance: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the distance each fan travelled between consecutive visits with a known location."""
    located_visits = visits(attendance).join(
        broadcast_if_small(get_locations_by_date(metadata)), "show_date"
    )
    legs = located_visits.withColumn(
        "start",
        lag("place").over(Window.partitionBy(FAN_ID_COLUMN).orderBy("show_date")),
    )
    distances = legs.filter("start IS NOT NULL").select(
        FAN_ID_COLUMN, haversine_km(col("start"), col("place")).alias("km")
    )
    return distances.groupBy(FAN_ID_COLUMN).agg(
        count("*").alias("legs"),
        F.sum("km").alias("total_km"),
        F.max("km").alias("longest_km"),
    )


def compute_rarity_stats(
    attendance: DataFrame, performances: DataFrame, notes: DataFrame
) -> DataFrame:
    """Count the performances each fan saw, in total and with notes, and find the one that ended the longest gap.

    Performances listed under the same set of shows are always seen together, so they are pre-aggregated into one
    bundle. This gives about one bundle per show and stays exact if a performance id appears under several shows.
    """
    setlist_entries = performances.selectExpr(
        "showid AS show_id", "uniqueid", "song", "gap", "~gap AS commonness"
    )
    rarity_sort_key = when(
        col("gap").isNotNull(), nulls_last("commonness", "uniqueid", "song", "gap")
    )
    rarest_per_show = setlist_entries.groupBy("show_id").agg(
        F.min(rarity_sort_key).alias("rarest")
    )
    note_flags = notes.select("uniqueid", lit(True).alias("is_noted")).distinct()
    shows_by_performance = setlist_entries.groupBy("uniqueid").agg(
        sort_array(collect_set("show_id")).alias("shows")
    )
    bundles = (
        shows_by_performance.join(note_flags, "uniqueid", "left")
        .groupBy("shows")
        .agg(
            F.min("uniqueid").alias("bundle"),
            count("*").alias("witnessed"),
            count("is_noted").alias("noted"),
        )
    )
    show_bundles = materialize(
        bundles.withColumn("show_id", explode("shows"))
        .drop("shows")
        .join(rarest_per_show, "show_id")
    )

    by_fan_bundle = (
        get_fan_show_pairs(attendance)
        .join(broadcast_if_small(show_bundles), "show_id")
        .groupBy(FAN_ID_COLUMN, "bundle", "witnessed", "noted")
    )
    totals = (
        by_fan_bundle.agg(F.min("rarest").alias("rarest"))
        .groupBy(FAN_ID_COLUMN)
        .agg(
            F.sum("witnessed").alias("witnessed"),
            F.sum("noted").alias("noted"),
            F.min("rarest").alias("rarest"),
        )
    )
    return totals.selectExpr(
        FAN_ID_COLUMN,
        "witnessed",
        "noted",
        "rarest.gap AS rarest_gap",
        "rarest.uniqueid AS rarest_id",
        "rarest.song AS rarest_song",
    )
