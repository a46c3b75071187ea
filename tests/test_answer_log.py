"""Test extracts that share an API response log. All responses are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

from stagedoor.operators.combine import create_small_dataframe
from stagedoor.sources.answer_log import ResponseLog, FreshnessPolicy, replay
from tests.support import raw, to_sorted_rows

CUTOFF = date(2024, 12, 26)
SHOWS = [
    {"showid": "old", "showdate": "2024-12-26"},
    {"showid": "new", "showdate": "2024-12-27"},
]
LIST_FEED_RECORDS = {
    "users": [{"uid": "1"}],
    "shows": SHOWS,
    "notes": SHOWS,
    "songs": [{"songid": "9"}],
    "venues": [],
}


def test_responses_expire_and_are_fully_replaced_unless_refresh_fails(spark, tmp_path):
    def make_response(key, day, hour=12, status=200, records=1, feed="reviews"):
        body = json.dumps({"data": [{}] * records + [5]})
        fetched_at = datetime(2025, 1, day, hour)
        return {
            "feed": feed,
            "request_key": key,
            "fetched_at": fetched_at,
            "status": status,
            "body": body,
        }

    responses_df = raw(
        spark,
        "api_responses",
        *(make_response("pieces", 1, hour, records=2) for hour in (0, 5, 5)),
        *(make_response("pieces", day, records=0) for day in (2, 3)),
        *(
            make_response("recent", day, status=status, records=day)
            for day, status in ((1, 200), (2, 200), (3, 503))
        ),
        make_response("late", 1, status=404),
        make_response("late", 2, hour=0),
        make_response("late", 3),
        make_response("none", 1, status=404, feed="metadata"),
    )
    keys = [
        ("reviews", key, key == "recent")
        for key in ("pieces", "recent", "late", "silent")
    ]
    requests_df = create_small_dataframe(
        spark,
        [*keys, ("metadata", "none", False)],
        "feed string, request_key string, recent boolean",
    )
    log = ResponseLog(spark, str(tmp_path))
    history = {}
    for day in (1, 2, 3):
        report = log.refresh(
            requests_df,
            replay(responses_df, date(2025, 1, day)),
            FreshnessPolicy(datetime(2025, 1, day), CUTOFF),
        )
        for key, *outcome in to_sorted_rows(
            report, "request_key", "state", "responses", "records"
        ):
            history.setdefault(key, []).append(tuple(outcome))

    assert history == {
        "pieces": [("missing", 3, 6), ("fresh", 3, 6), ("expired", 1, 0)],
        "recent": [("missing", 1, 1), ("recent", 1, 2), ("recent", 1, 2)],
        "late": [("missing", None, None), ("missing", 1, 1), ("fresh", 1, 1)],
        "silent": [("missing", None, None)] * 3,
        "none": [("missing", 1, 0), ("fresh", 1, 0), ("expired", 1, 0)],
    }
    assert to_sorted_rows(report.filter("open"), "request_key") == [
        ("none",),
        ("recent",),
        ("silent",),
    ]
    fetch_day_by_key = {
        key: fetched_at.day
        for key, fetched_at in to_sorted_rows(
            log.responses(), "request_key", "fetched_at"
        )
    }
    assert fetch_day_by_key == {"pieces": 3, "recent": 2, "late": 2, "none": 1}
    assert to_sorted_rows(log.entries().filter("NOT final"), "status") == [
        (None,)
    ] * 4 + [(404,), (503,)]
