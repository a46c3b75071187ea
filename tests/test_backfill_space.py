"""Test that a backfill stores its feeds and event keys compactly on disk."""

from __future__ import annotations

import gzip
import json
from stagedoor.operators.sizing import SMALL_INPUT_SETTING
from stagedoor.sources.feeds import ATTENDANCE
from stagedoor.sources.landing import LandingFolder
from tests.support import raw, to_sorted_rows


def test_large_feed_is_written_as_gzipped_json_lines(spark, tmp_path, as_if_large):
    attendance_df = raw(spark, "attendance", {"uid": "1"}, {"uid": ""})
    landing = LandingFolder(spark, str(tmp_path))
    assert landing.land(ATTENDANCE, attendance_df) == 2
    lines = b"".join(
        gzip.decompress(part.read_bytes())
        for part in tmp_path.glob("attendance.json/part-*")
    )
    assert sorted(json.loads(line)["uid"] for line in lines.splitlines()) == ["", "1"]
    assert to_sorted_rows(landing.raw(ATTENDANCE)) == to_sorted_rows(attendance_df)
