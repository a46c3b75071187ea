"""Tests for edge cases in the event and profile models, with hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stagedoor.models import events, profiles
from tests.support import feed, to_sorted_rows

SHOW = {"showid": "s1", "showdate": "2021-03-04"}
VENUE = {"venue": "Hall", "city": "Town", "state": ""}


def track(position: int, slug: str) -> dict:
    return {
        "position": position,
        "slug": slug,
        "set_name": "Set 1",
        "title": slug.title(),
    }


@pytest.fixture
def shows(spark):
    return feed(spark, "shows", SHOW | VENUE)


@pytest.fixture
def metadata(spark):
    tracks = [track(5, "tide"), track(1, "moth"), track(2, "tide")]
    return feed(spark, "metadata", {"date": date(2021, 3, 4), "tracks": tracks})


def test_song_events_are_numbered_consecutively_and_evenly_spaced(
    spark, shows, metadata
):
    song_events_df = events.heard_song_events(
        feed(spark, "attendance", SHOW | {"uid": "1"}), shows, metadata
    )
    assert to_sorted_rows(song_events_df, "song_number", "time", "performance_id") == [
        (1, datetime(2021, 3, 4, 0, 4, 20), "2021-03-04-Set 1-1-moth"),
        (2, datetime(2021, 3, 4, 0, 8, 40), "2021-03-04-Set 1-2-tide"),
        (3, datetime(2021, 3, 4, 0, 13, 0), "2021-03-04-Set 1-5-tide"),
    ]


@pytest.mark.parametrize("second_name", ["ann", "bea"])
def test_duplicate_attendance_emits_two_consecutive_events_per_song(
    spark, shows, metadata, second_name
):
    attendance_df = feed(
        spark,
        "attendance",
        *(SHOW | {"uid": "1", "username": name} for name in (second_name, "ann")),
    )
    song_events = to_sorted_rows(
        events.heard_song_events(attendance_df, shows, metadata),
        "song_number",
        "track_slug",
        "username",
    )
    assert len(song_events) == 6
    assert song_events[:3] == [
        (1, "moth", "ann"),
        (2, "moth", second_name),
        (3, "tide", "ann"),
    ]


def test_show_without_recording_has_review_events_but_no_attend_events(spark, shows):
    empty_metadata_df = feed(spark, "metadata")
    reviews_df = feed(
        spark, "reviews", SHOW | {"score": "7", "posted_at": "2021-04-09 10:00:00"}
    )
    assert events.attend_events(
        feed(spark, "attendance", SHOW), shows, empty_metadata_df
    ).isEmpty()
    review_events_df = events.review_events(reviews_df, shows, empty_metadata_df)
    assert to_sorted_rows(review_events_df, "time", "rating", "latitude") == [
        (datetime(2021, 3, 5), 7, None)
    ]


def test_song_played_twice_joins_to_both_setlist_entries(spark, shows, metadata):
    setlist_df = feed(
        spark,
        "performances",
        *(
            SHOW | {"slug": "tide", "set": "1", "position": position}
            for position in "25"
        ),
    )
    notes_df = feed(
        spark,
        "notes",
        SHOW
        | {
            "slug": "tide",
            "set": "1",
            "position": "05",
            "jamchart_description": "long",
        },
    )
    actual = to_sorted_rows(
        profiles.performance_profiles(metadata, shows, setlist_df, notes_df),
        "track_position",
        "jam_notes",
    )
    assert actual == [(2, None), (2, "long"), (5, None), (5, "long")]


@pytest.mark.parametrize(
    ("state", "notes", "names"),
    [("", 2, ["Hall - Town, "] * 2), (None, 1, ["upcoming"]), ("", 0, [])],
)
def test_show_has_one_profile_per_note(spark, metadata, state, notes, names):
    shows_df = feed(spark, "shows", SHOW | VENUE | {"state": state})
    profiles_df = profiles.show_profiles(
        shows_df, metadata, feed(spark, "notes", *[SHOW] * notes)
    )
    assert to_sorted_rows(profiles_df, "name", "email", "num_songs") == [
        (name, "04/03/2021", 3) for name in names
    ]
