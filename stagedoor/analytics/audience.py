"""Audience analytics by time and location: retention, funnels, segmentation and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from stagedoor.functions.labels import era
from stagedoor.functions.times import days_between, year_of
from stagedoor.functions.values import is_non_empty, read_date
from stagedoor.models.recordings import get_locations_by_date
from stagedoor.models.visits import (
    FAN_ID_COLUMN,
    compute_exposure,
    collect_fan_dates,
    signups,
    visits,
)
from stagedoor.operators.combine import create_small_dataframe, union_by_name
from stagedoor.operators.ordering import with_exclusive_cumsum

ALL = "all"


def cohort_retention(attendance: DataFrame) -> DataFrame:
    """Compute yearly retention for cohorts of fans grouped by the year of their first visit."""
    years = collect_fan_dates(attendance).select(
        array_distinct(transform("dates", year_of)).alias("years")
    )
    active_years = years.select(
        array_min("years").alias("cohort_year"), explode("years").alias("year")
    )
    retained_counts = active_years.groupBy("cohort_year", "year").agg(
        count("*").alias("retained")
    )
    # Every fan is active in their first year, so the maximum count equals the cohort size.
    cohorts = retained_counts.withColumn(
        "cohort_size", F.max("retained").over(Window.partitionBy("cohort_year"))
    )
    return cohorts.selectExpr(
        "cohort_year",
        "year - cohort_year AS years_since",
        "cohort_size",
        "retained",
        "retained / cohort_size AS retention",
    )


def signup_funnel(
    users: DataFrame, attendance: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count the fans who signed up, then attended a show, then reviewed that show, by sign-up year."""
    fan_shows = attendance.selectExpr(
        f"uid AS {FAN_ID_COLUMN}", "showid", "showdate"
    ).distinct()
    review_dates = reviews.groupBy(col("uid").alias(FAN_ID_COLUMN), "showid").agg(
        F.max("posted_at").cast("date").alias("posted")
    )
    history = signups(users).join(
        fan_shows.join(review_dates, [FAN_ID_COLUMN, "showid"], "left"),
        FAN_ID_COLUMN,
        "left",
    )
    is_since_signup = col("showdate") >= col("joined")
    fans = history.groupBy(FAN_ID_COLUMN, "joined").agg(
        F.min(when(is_since_signup, col("showdate"))).alias("first_show"),
        bool_or(is_since_signup & (col("posted") >= col("showdate"))).alias(
            "has_reviewed"
        ),
    )
    return fans.groupBy(year_of("joined").alias("join_year")).agg(
        count("*").alias("joined"),
        count("first_show").alias("attended"),
        count_if("has_reviewed").alias("reviewed"),
        avg(days_between("joined", "first_show")).alias("mean_days_to_show"),
    )


def event_segmentation(spans: DataFrame) -> DataFrame:
    """Count events and distinct fans in ``event_spans`` by event name and era, labelling subtotals 'all'.

    Spans are pre-aggregated to one row per fan, event and era, so only those rows are exploded for the subtotals.
    """
    event_count = F.sum("events").alias("events")
    time_bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    valid_spans = spans.filter(
        is_non_empty(FAN_ID_COLUMN) & col("first_time").isNotNull()
    )
    per_fan = valid_spans.groupBy(FAN_ID_COLUMN, "event", "era").agg(
        event_count, *time_bounds
    )
    for dimension in ("event", "era"):
        per_fan = per_fan.withColumn(dimension, explode(array(dimension, lit(ALL))))
    grand_total = create_small_dataframe(
        spans.sparkSession, [(ALL, ALL, 0)], "event string, era string, events bigint"
    )
    by_segment = union_by_name([per_fan, grand_total]).groupBy("event", "era")
    return by_segment.agg(
        event_count, count_distinct(FAN_ID_COLUMN).alias("fans"), *time_bounds
    )


def rolling_active_fans(attendance: DataFrame, days: int = 365) -> DataFrame:
    """For each date with visits, compute the exact distinct fan count over the window of ``days`` ending on it.

    Each visit starts an active interval that ends when it leaves the window or at the fan's next visit. A fan's
    intervals never overlap, so a running sum of +1 per start and -1 per end counts each fan once.
    """
    indexed_visits = collect_fan_dates(attendance).select(
        "dates", posexplode("dates").alias("index", "show_date")
    )
    intervals = indexed_visits.withColumn(
        "until", least(date_add("show_date", days), get("dates", col("index") + 1))
    )
    start = expr(
        "struct(show_date, 1 AS fans, int(index = 0) AS new_fans, 1 AS change)"
    )
    end = expr("struct(until AS show_date, 0 AS fans, 0 AS new_fans, -1 AS change)")
    deltas = intervals.select(inline(array(start, end)))
    daily = deltas.groupBy("show_date").agg(
        *(F.sum(name).alias(name) for name in ("fans", "new_fans", "change"))
    )

    for total_column, delta_column in (
        ("active_fans", "change"),
        ("total_fans", "new_fans"),
    ):
        # The input is small: at most one row per calendar day.
        daily = with_exclusive_cumsum(
            daily, total_column, delta_column, [], ["show_date"], large=False
        )
        daily = daily.withColumn(total_column, col(total_column) + col(delta_column))
    return daily.filter("fans > 0").drop("change")


def aggregate_by_geo_grid(attendance: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count visits, fans and dates per era and one-degree grid cell. Visits without a location share a null cell."""
    located_visits = visits(attendance).join(
        get_locations_by_date(metadata), "show_date", "left"
    )
    by_cell = located_visits.groupBy(
        era("show_date").alias("era"),
        floor("place.latitude").alias("lat_cell"),
        floor("place.longitude").alias("lon_cell"),
    )
    return by_cell.agg(
        count("*").alias("visits"),
        count_distinct(FAN_ID_COLUMN).alias("fans"),
        count_distinct("show_date").alias("dates"),
    )


def annotation_impact(
    annotations: DataFrame, attendance: DataFrame, users: DataFrame, days: int = 90
) -> DataFrame:
    """Count visits, fans and sign-ups in the ``days`` before, and the ``days`` starting on, each annotation date.

    Each period is exploded to one row per day, which turns the range join into an equi-join.
    """
    entries = annotations.select(
        read_date("date").alias("annotation_date"), "message"
    ).distinct()
    entries = entries.filter("annotation_date IS NOT NULL")
    offsets = explode(sequence(lit(-days), lit(days - 1)))
    periods = (
        entries.select("annotation_date")
        .distinct()
        .withColumn("offset", offsets)
        .selectExpr(
            "annotation_date",
            "offset >= 0 AS after",
            "date_add(annotation_date, offset) AS day",
            "1 AS times",
        )
    )
    period_keys = ["annotation_date", "after"]
    exposure = compute_exposure(
        visits(attendance).withColumnRenamed("show_date", "day"), periods, period_keys
    )
    daily_signups = (
        signups(users)
        .groupBy(col("joined").alias("day"))
        .agg(count("*").alias("signups"))
    )
    metrics = union_by_name(
        [
            exposure.withColumnRenamed("encounters", "visits"),
            daily_signups.join(periods, "day"),
        ]
    )

    aggregations = (
        F.sum(when(col("after") == (side == "after"), col(metric))).alias(
            f"{metric}_{side}"
        )
        for metric in ("visits", "fans", "signups")
        for side in ("before", "after")
    )
    impact = metrics.groupBy("annotation_date").agg(*aggregations)
    return entries.join(impact, "annotation_date", "left").fillna(0)
