"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from stagedoor.learning import fans, ratings, recommendations, setlists
from stagedoor.models.visits import collect_fan_dates
from stagedoor.sources.tables import read_typed_feed
from stagedoor.sql_specs import get_spec_sql
from tests.support import feed, to_sorted_rows, run_sql


@pytest.fixture
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def load_attendance_histories(data_dir: str) -> dict[str, list[date]]:
    histories = defaultdict(list)
    for fan, day in to_sorted_rows(run_sql(data_dir, get_spec_sql("fan_visits"))):
        histories[fan].append(day)
    return histories


@pytest.mark.parametrize("cells_per_tile", [100, recommendations.CELLS_PER_TILE])
def test_recommendation_scores_match_brute_force(spark, rough_dir, cells_per_tile):
    histories = load_attendance_histories(rough_dir)
    fans_by_date = {
        day: {fan for fan in histories if day in histories[fan]}
        for days in histories.values()
        for day in days
    }

    def compute_affinity(attended: date, candidate: date) -> float:
        overlap_ratio = len(fans_by_date[attended] & fans_by_date[candidate]) / len(
            fans_by_date[attended]
        )
        return (
            overlap_ratio
            / len(fans_by_date[candidate]) ** recommendations.POPULARITY_DAMPING
        ) ** recommendations.SHARPNESS

    expected = {
        (fan, candidate): sum(
            compute_affinity(attended, candidate) for attended in days
        )
        for fan, days in histories.items()
        for candidate in fans_by_date.keys() - days
    }
    recommendations_df = recommendations.recommend(
        collect_fan_dates(read_typed_feed(spark, rough_dir, "attendance")),
        100,
        cells_per_tile,
    )
    scores = {
        (fan, day): score for fan, _, day, score in to_sorted_rows(recommendations_df)
    }
    assert scores == pytest.approx(expected, rel=1e-5, abs=1e-12)


@pytest.mark.parametrize("points", [1, 6, 7])
def test_segment_count_matches_distinct_points_up_to_limit(spark, points):
    attendance_rows = (
        {"uid": f"{prefix}{year}", "showdate": f"{2000 + year}-01-01"}
        for year in range(points)
        for prefix in "ab"
    )
    assignments = set(
        to_sorted_rows(
            fans.segment_fans(feed(spark, "attendance", *attendance_rows)),
            "first_year",
            "segment",
        )
    )
    assert len(assignments) == points
    assert {segment for _, segment in assignments} == set(range(min(points, 6)))


def test_returning_fans_rank_higher_without_data_leakage(spark, data_dir):
    attendance_df = read_typed_feed(spark, data_dir, "attendance")
    predictions = (
        fans.predict_fan_return(attendance_df)
        .toPandas()
        .set_index("distinct_id")
        .sort_index()
    )
    churned_probs, returned_probs = (
        probs.to_numpy() for _, probs in predictions.groupby("returned")["probability"]
    )
    assert (returned_probs[:, None] > churned_probs).mean() >= 0.8
    assert set(predictions.index[predictions["returned"]]) == {
        fan
        for fan, days in load_attendance_histories(data_dir).items()
        if days[0].year < 2021 and any(2021 <= day.year <= 2024 for day in days)
    }
    pre_cutoff_predictions_df = fans.predict_fan_return(
        attendance_df.where("showdate < '2021-01-01'")
    )
    assert (
        dict(to_sorted_rows(pre_cutoff_predictions_df, "distinct_id", "probability"))
        == predictions["probability"].to_dict()
    )


def test_predicted_rating_depends_only_on_review_words(spark):
    # Synthetic reviews.
    training_reviews = [("great night", "9"), ("dull night", "1")] * 3
    holdout_reviews = [
        ("GREAT", "1"),
        ("great", "9"),
        ("dull", "9"),
        (None, "1"),
        ("unheard-of", "9"),
    ]
    rows = (
        {
            "reviewid": f"{year}-{index}",
            "posted_at": f"{year}-01-01 00:00:00",
            "review_text": text,
            "score": score,
        }
        for year, reviews in ((2020, training_reviews), (2023, holdout_reviews))
        for index, (text, score) in enumerate(reviews)
    )
    predictions = to_sorted_rows(ratings.predict_ratings(feed(spark, "reviews", *rows)))
    great_uppercase, great, dull, missing, unknown = (
        rating for _, _, rating in predictions
    )
    assert great_uppercase == great > missing == unknown > dull


def test_next_song_prediction_excludes_songs_already_played_in_show(spark):
    songs_by_date = {
        "2001-01-01": "ab",
        "2001-01-02": "ab",
        "2001-01-03": "ac",
        "2021-01-01": "baxy",
    }
    performance_rows = (
        {"showid": day, "showdate": day, "position": str(5 * index), "songid": song}
        for day, songs in songs_by_date.items()
        for index, song in enumerate(songs)
    )
    predictions_df = setlists.predict_next_songs(
        feed(spark, "performances", *performance_rows)
    ).drop("show_id")
    assert to_sorted_rows(predictions_df) == [
        (0, "b", "a", "a"),
        (5, "a", "x", "c"),
        (10, "x", "y", "a"),
    ]


def test_word_in_single_training_review_affects_predicted_rating(spark):
    # Synthetic reviews.
    reviews = [
        *((2020, "fine", "5"),) * 200,
        (2020, "sublime", "10"),
        (2023, "sublime", "1"),
        (2023, "unknown", "1"),
    ]
    rows = (
        {
            "reviewid": str(review_id),
            "posted_at": f"{year}-01-01 00:00:00",
            "review_text": text,
            "score": score,
        }
        for review_id, (year, text, score) in enumerate(reviews)
    )
    (_, _, sublime), (_, _, unknown) = to_sorted_rows(
        ratings.predict_ratings(feed(spark, "reviews", *rows))
    )
    assert sublime > unknown + 0.5


def test_empty_segment_is_reseeded_with_farthest_point(spark):
    points_df = spark.createDataFrame(
        [([value],) for value in (0.0, 1.0, 10.0, 11.0, 40.0)], "position array<double>"
    )
    assigned_df = fans.assign_segments(points_df, [[0.5], [-99.0], [12.0]], count=3)
    assert [
        segment for _, segment in to_sorted_rows(assigned_df, "position", "segment")
    ] == [0, 0, 1, 1, 2]
