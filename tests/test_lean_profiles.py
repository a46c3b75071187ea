"""Tests for runs that need one profile per ID. All records and revisions are synthetic."""

from __future__ import annotations

import random
from datetime import date

import pytest
from stagedoor.delivery.records import deduplicate_profiles
from stagedoor.models.catalog import LEAN_PROFILE_MODELS, PROFILE_MODELS
from tests.support import feed, to_sorted_rows


@pytest.mark.parametrize("at", [0, 1])
def test_lean_models_yield_same_deduplicated_profiles_from_fewer_rows(spark, at):
    choice = random.Random(1).choice
    days = [date(2020, 1, day) for day in range(1, 29)] * 6

    def make_random_fields(*names):
        return {name: choice([None, "", "1", "1 ", "10", "2"]) for name in names}

    def make_show(day, *names):
        return {"showid": str(day), "showdate": str(day)} | make_random_fields(*names)

    def make_recording(day):
        track = {
            "slug": "tide",
            "position": 1,
            "duration": choice([None, 1, 2, 9000]),
            "likes_count": choice([1, 2]),
        }
        return {
            "date": day,
            "tracks": [track | make_random_fields("title", "mp3_url")],
        } | make_random_fields("tour_name", "album_cover_url")

    setlist_entry = {"slug": "tide", "set": "1", "position": "1"}
    tables = {
        "shows": [make_show(day, "venue", "city", "state") for day in days],
        "metadata": [make_recording(day) for day in days],
        "performances": [
            make_show(day, "tourname", "reviews", "gap", "songid", "trans_mark")
            | setlist_entry
            for day in days
        ],
        "notes": [
            make_show(day, "jamchart_description", "reviews", "footnote")
            | setlist_entry
            for day in days
        ],
    }
    feeds = {name: feed(spark, name, *rows) for name, rows in tables.items()}
    lean_df = LEAN_PROFILE_MODELS[at].build(feeds)
    full_df = PROFILE_MODELS[at].build(feeds)
    assert to_sorted_rows(
        deduplicate_profiles(lean_df), *full_df.columns
    ) == to_sorted_rows(deduplicate_profiles(full_df), *full_df.columns)
    assert 0 < 36 * lean_df.count() <= full_df.count()
