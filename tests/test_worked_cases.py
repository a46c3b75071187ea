"""Test every exact report and audit against hand-calculated results on a small synthetic dataset.

Fan a attended all three shows and has a duplicate attendance record for the first. Fan b attended the
first and third, and has a record with no date for the second. Fan c only wrote a review. Fan x and their
show are orphan references. The third show has no recording, and one song from the second is spelled
differently in the setlist and the recording.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from stagedoor.quality.keys import audit_keys
from stagedoor.registry import all_jobs
from tests.support import raw, to_sorted_rows, write_tables

# The first two dates are exactly 365 days apart and fall in different eras.
D1 = date(2000, 1, 1)
D2 = date(2000, 12, 31)
D3 = date(2001, 1, 10)
ATTENDED = "attended show"
HEARD = "heard song"
REVIEWED = "reviewed show"


def table(names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(names.split(), map(str, row), strict=True)) for row in rows]


def recording(show_date: date, longitude: float, **durations: int) -> dict:
    tracks = [
        {
            "slug": slug,
            "position": position,
            "duration": duration,
            "tags": [{"name": "jam"}] * 2 * (slug == "tide"),
        }
        for position, (slug, duration) in enumerate(durations.items(), start=1)
    ]
    return {
        "date": show_date,
        "venue": {"latitude": 0.0, "longitude": longitude},
        "tracks": tracks,
    }


HISTORY = {
    "shows": table(
        "showid showdate venueid", ("s1", D1, "v1"), ("s2", D2, "v2"), ("s3", D3, "v2")
    ),
    "venues": table(
        "venueid venuename alias", ("v1", "Barn", "v2"), ("v2", "Hall", "0")
    ),
    "songs": table("songid song", (1, "Tide"), (2, "Moss")),
    "users": table(
        "uid date_joined",
        ("a", "1999-12-22 23:00:00"),
        ("b", "2001-01-05 00:00:00"),
        ("c", "1999-06-01 00:00:00"),
    ),
    "attendance": table(
        "uid showid showdate venueid",
        *[
            ("a", "s1", D1, "v1"),
            ("a", "s1", D1, "v1"),
            ("a", "s2", D2, "v2"),
            ("a", "s3", D3, "v2"),
        ],
        *[
            ("b", "s1", D1, "v1"),
            ("b", "s2", "", "v2"),
            ("b", "s3", D3, "v2"),
            ("x", "s9", "soon", "v9"),
        ],
    ),
    "reviews": table(
        "reviewid uid showid showdate posted_at score",
        ("r1", "a", "s1", D1, "2000-01-03 00:00:00", 9),
        ("r2", "a", "s1", D1, "2000-01-08 00:00:00", 10),
        ("r3", "c", "s1", D1, "2000-01-31 00:00:00", ""),
        ("r4", "b", "s3", D3, "2001-01-11 00:00:00", 4),
    ),
    "performances": table(
        "uniqueid showid showdate position songid song slug gap trans_mark",
        ("p1", "s1", D1, 1, 1, "Tide", "tide", 9, " > "),
        ("p2", "s1", D1, 2, 2, "Moss", "moss", 10, ""),
        ("p3", "s2", D2, 1, 1, "Tide", "tide", 1, ", "),
        ("p4", "s2", D2, 2, 3, "Fern", "fern", "", ""),
    ),
    "notes": table("uniqueid showid", ("p1", "s1")),
    "metadata": [
        recording(D1, 10.5, tide=1000, moss=2000),
        recording(D2, -79.5, tide=4000, ferns=8000),
    ],
    "annotations": table("message date", ("Break", "2001-1-1")),
}

QUARTER_EQUATOR_KM = pytest.approx(6371 * math.pi / 2)


def compute_rank_after_twenty_iterations(intercept: float):
    """Return the expected rank in a complete bipartite graph of two fans and three shows.

    With ``s`` as the rank scaled by 7, every two iterations map ``s`` to ``intercept + 0.85**2 * s``.
    """
    fixed_point = intercept / (1 - 0.85**2)
    return pytest.approx((fixed_point + (1 - fixed_point) * 0.85**20) / 7)


# The leading columns of each job's rows, in sorted order.
EXPECTED = {
    "fan_lifetime_stats": [
        ("a", 3, D1, D3, 4, 3, 15000, 2),
        ("b", 2, D1, D3, 2, 2, 3000, 1),
        ("c", 0, None, None, 0, 0, 0, 1),
    ],
    "fan_top_songs": [
        *[
            ("a", 1, "tide", 2, D1, D2),
            ("a", 2, "ferns", 1, D2, D2),
            ("a", 3, "moss", 1, D1, D1),
        ],
        *[("b", 1, "moss", 1, D1, D1), ("b", 2, "tide", 1, D1, D1)],
    ],
    "fan_unheard_songs": [("b", 1, "ferns", 1)],
    "fan_song_debuts": [
        *[("a", D1, 1, 2, 2, 2), ("a", D2, 2, 2, 1, 3), ("a", D3, 3, 0, 0, 3)],
        *[("b", D1, 1, 2, 2, 2), ("b", D3, 2, 0, 0, 2)],
    ],
    "fan_venue_visits": [
        *[("a", "v1", "Barn", 1, D1, D1, False), ("a", "v2", "Hall", 2, D2, D3, True)],
        *[("b", "v1", "Barn", 1, D1, D1, False), ("b", "v2", "Hall", 2, D3, D3, True)],
        ("x", "v9", None, 1, None, None, True),
    ],
    "fan_show_runs": [("a", D1, D3, 3)],
    "fan_travel_distance": [("a", 1, QUARTER_EQUATOR_KM, QUARTER_EQUATOR_KM)],
    "fan_rarities": [("a", 4, 1, 10, "p2", "Moss"), ("b", 4, 1, 10, "p2", "Moss")],
    "cohort_retention": [(2000, 0, 2, 2, 1.0), (2000, 1, 2, 2, 1.0)],
    "signup_funnel": [(1999, 2, 1, 1, 10.0), (2001, 1, 1, 1, 5.0)],
    "event_segmentation": [
        *[("all", "1.0", 10, 3), ("all", "2.0", 4, 2), ("all", "all", 14, 3)],
        *[(ATTENDED, "1.0", 2, 2), (ATTENDED, "2.0", 1, 1), (ATTENDED, "all", 3, 2)],
        *[(HEARD, "1.0", 6, 2), (HEARD, "2.0", 2, 1), (HEARD, "all", 8, 2)],
        *[(REVIEWED, "1.0", 2, 2), (REVIEWED, "2.0", 1, 1), (REVIEWED, "all", 3, 3)],
    ],
    "rolling_active_fans": [(D1, 2, 2, 2, 2), (D2, 1, 0, 1, 2), (D3, 2, 0, 2, 2)],
    "attendance_geo_grid": [
        ("1.0", 0, 10, 2, 2, 1),
        ("2.0", None, None, 2, 2, 1),
        ("2.0", 0, -80, 1, 1, 1),
    ],
    "annotation_impact": [(date(2001, 1, 1), "Break", 1, 2, 1, 2, 0, 1)],
    "show_scorecard": [
        ("s1", D1, 2, 3, 9.5, 9.5, 1, 1),
        ("s2", D2, 2, 0, None, None, 0, 1),
        ("s3", D3, 2, 1, 4.0, 4.0, 1, 1),
    ],
    "top_reviews_per_show": [
        ("s1", 1, "r2", "a", 10),
        ("s1", 2, "r1", "a", 9),
        ("s3", 1, "r4", "b", 4),
    ],
    "show_audience_overlap": [
        *[
            ("s1", 1, "s2", 2, 1.0),
            ("s1", 2, "s3", 2, 1.0),
            ("s2", 1, "s1", 2, 1.0),
            ("s2", 2, "s3", 2, 1.0),
        ],
        *[("s3", 1, "s1", 2, 1.0), ("s3", 2, "s2", 2, 1.0)],
    ],
    "venue_alias_resolution": [("v1", "v2", 1, 2), ("v2", "v2", 0, 2)],
    "song_reach_by_era": [
        *[(None, "2.0", None, 1, 1, 1), ("1", "1.0", "Tide", 1, 2, 2)],
        *[("1", "2.0", "Tide", 1, 1, 1), ("2", "1.0", "Moss", 1, 2, 2)],
    ],
    "song_flows": [("1", "2", "segue (>)", 1, 2), ("1", "3", "pause (,)", 1, 2)],
    "track_tag_exposure": [("jam", 2000, 2, 3, 2)],
    "fan_show_rank": [
        *(
            (
                "fan",
                fan,
                3,
                compute_rank_after_twenty_iterations(0.15 + 0.85 * 0.15 * 3 / 2),
            )
            for fan in "ab"
        ),
        ("fan", "x", 1, pytest.approx(1 / 7)),
        *(
            (
                "show",
                show,
                2,
                compute_rank_after_twenty_iterations(0.15 + 0.85 * 0.15 * 2 / 3),
            )
            for show in ("s1", "s2", "s3")
        ),
        ("show", "s9", 1, pytest.approx(1 / 7)),
    ],
    "feed_key_audit": [
        *[
            ("attendance", 8, 0, 7, 1, 0),
            ("metadata", 2, 0, 2, 0, 0),
            ("notes", 1, 0, 1, 0, 0),
        ],
        *[
            ("performances", 4, 0, 4, 0, 0),
            ("reviews", 4, 0, 4, 0, 0),
            ("shows", 3, 0, 3, 0, 0),
        ],
        *[
            ("songs", 2, 0, 2, 0, 0),
            ("users", 3, 0, 3, 0, 0),
            ("venues", 2, 0, 2, 0, 0),
        ],
    ],
    "orphan_references": [
        *[
            ("attendance.showid", 8, 0, 1, 1),
            ("attendance.uid", 8, 0, 1, 1),
            ("attendance.venueid", 8, 0, 1, 1),
        ],
        *[
            ("notes.showid", 1, 0, 0, 0),
            ("performances.showid", 4, 0, 0, 0),
            ("performances.songid", 4, 0, 1, 1),
        ],
        *[
            ("reviews.showid", 4, 0, 0, 0),
            ("reviews.uid", 4, 0, 0, 0),
            ("shows.venueid", 3, 0, 0, 0),
        ],
    ],
    "attendance_join_loss": [
        *[
            ("s1", "complete", 3, 3, 6),
            ("s2", "bad_date", 1, 0, 0),
            ("s2", "complete", 1, 1, 2),
        ],
        *[("s3", "no_recording", 2, 0, 0), ("s9", "unknown_show", 1, 0, 0)],
    ],
    "attendance_date_repairs": [("b", "s2", None, D2, 1, 0, 2)],
    "profile_coverage": [
        *[(ATTENDED, "distinct_id", 4, 0, 0), (ATTENDED, "show_id", 4, 1, 1)],
        *[
            (HEARD, "distinct_id", 8, 0, 0),
            (HEARD, "performance_id", 8, 1, 1),
            (HEARD, "show_id", 8, 2, 1),
        ],
        *[(REVIEWED, "distinct_id", 4, 0, 0), (REVIEWED, "show_id", 4, 1, 1)],
    ],
    "event_id_collisions": [(REVIEWED, "a", D1, 2, "r1,r2")],
    "lookback_missed_reviews": [(2000, 3, 2, 7, 30, 30), (2001, 1, 0, 1, 1, 1)],
    "setlist_recording_mismatch": [
        (D2, "fern", 1, 0, "not_recorded", 1),
        (D2, "ferns", 0, 1, "not_in_setlist", 1),
    ],
    "slug_repair_matches": [(D2, "ferns", "fern", 1)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    jobs = all_jobs()
    input_dir = write_tables(tmp_path_factory.mktemp("history"), HISTORY)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=jobs[name]: job(spark, input_dir).toArrow())
            for name in EXPECTED
        }


def test_key_audit_distinguishes_null_from_empty_string_in_nested_fields(spark):
    date_slug_pairs = [(D1, None), (D1, ""), (D2, None), (D2, None), (None, "")]
    metadata_df = raw(
        spark,
        "metadata",
        *({"date": day, "tracks": [{"slug": slug}]} for day, slug in date_slug_pairs),
    )
    assert to_sorted_rows(audit_keys({"metadata": metadata_df})) == [
        ("metadata", 5, 1, 2, 2, 1)
    ]
