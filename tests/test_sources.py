"""Tests for reading API responses and landed files. All responses, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime

import pytest

from stagedoor.operators.combine import create_small_dataframe
from stagedoor.sources import jobs
from stagedoor.sources.archive import restore_files
from stagedoor.sources.feeds import METADATA, NOTES, SHOWS, USERS
from stagedoor.sources.fetching import Fetcher
from stagedoor.sources.landing import (
    LandingFolder,
    ingest,
    build_ingest_report,
    load_tables,
)
from stagedoor.sources.responses import feed_records
from stagedoor.sources.selection import (
    filter_after_cutoff,
    resolve_cutoff,
    filter_past_shows,
    build_show_requests,
)
from stagedoor.sql_specs import to_standalone_sql
from stagedoor.storage.commits import CommitFolder
from tests.support import raw, to_sorted_rows, run_sql


@pytest.mark.parametrize(
    ("requested", "cutoff"),
    [
        ("2020-5-3", date(2020, 5, 3)),
        *((text, date(2024, 12, 26)) for text in (None, "", "soon", "2023-02-30")),
    ],
)
def test_unparseable_cutoff_defaults_to_last_seven_days(requested, cutoff):
    assert resolve_cutoff(requested, today=date(2025, 1, 2)) == cutoff


def test_timestamp_cutoff_resolves_to_utc_date(caplog):
    assert (
        resolve_cutoff("2000-01-01T02:00:00+05:00")
        == resolve_cutoff("1999-12-31 23:59:59")
        == date(1999, 12, 31)
    )
    assert resolve_cutoff("2000-01-01T25:00", today=date(2025, 1, 2)) == date(
        2024, 12, 26
    )
    assert "neither a day nor a timestamp" in caplog.text


def test_cutoff_excludes_same_day_shows_but_keeps_signups_after_midnight(spark):
    cutoff = date(2024, 12, 26)
    shows_df = raw(
        spark,
        "shows",
        {"showdate": "2024-12-26"},
        {"showdate": "2099-1-1"},
        {"showdate": "later"},
    )
    users_df = raw(
        spark,
        "users",
        {"date_joined": "2024-12-26 00:00:00"},
        {"date_joined": "2024-12-26 00:00:01"},
    )
    assert to_sorted_rows(filter_after_cutoff(shows_df, SHOWS, cutoff), "showdate") == [
        ("2099-1-1",)
    ]
    assert to_sorted_rows(
        filter_after_cutoff(users_df, USERS, cutoff), "date_joined"
    ) == [("2024-12-26 00:00:01",)]


def test_date_keyed_requests_are_deduplicated_for_past_shows(spark):
    show_dates = {"a": "2012-09-15", "b": "2012-09-15", "c": "2025-01-11"}
    shows_df = raw(
        spark,
        "shows",
        *({"showid": show_id, "showdate": day} for show_id, day in show_dates.items()),
    )
    assert to_sorted_rows(
        build_show_requests(filter_past_shows(shows_df, date(2025, 1, 11)))
    ) == [
        ("attendance", "a"),
        ("attendance", "b"),
        ("metadata", "2012-09-15"),
        ("performances", "2012-09-15"),
        ("reviews", "a"),
        ("reviews", "b"),
    ]


def test_record_positions_are_preserved_when_non_object_elements_are_skipped(spark):
    body = json.dumps(
        {"data": [{"uid": 7}, 5, None, '{"uid": "text"}', {"uid": "", "other": 1}]}
    )
    responses = [
        {"status": 200, "body": body},
        {"status": 500, "body": body},
        {"status": 200, "body": body + "}"},
    ]
    responses_df = raw(
        spark,
        "api_responses",
        *({"feed": "users"} | response for response in responses),
    )
    assert to_sorted_rows(feed_records(responses_df, USERS), "record_no", "uid") == [
        (1, "7"),
        (5, ""),
    ]


def test_duplicate_json_key_with_non_object_elements_drops_no_records(spark):
    body = '{"data":[{"uid":"1"},5,{"uid":"2","x":1,"x":2},[{"uid":"nested"}],{"uid":"3"}]}'
    responses_df = raw(
        spark, "api_responses", {"feed": "users", "status": 200, "body": body}
    )
    assert to_sorted_rows(feed_records(responses_df, USERS), "record_no", "uid") == [
        (1, "1"),
        (3, "2"),
        (5, "3"),
    ]


@pytest.mark.parametrize("stray", ["", "5,"])
def test_unquoted_numbers_are_read_verbatim(spark, stray):
    numbers = ["1.50", "1.5", "-0.0001", "1e3", "12345678.25", "1234567890" * 4 + "12"]
    username = 'says ": 1.50\\' * 5000
    records = ",".join(
        f'{{"username": {json.dumps(username)}, "uid": {number}}}' for number in numbers
    )
    bodies = [
        f'{{"data":[{stray}{records}]}}',
        '{"data":[{"uid":01.50}]}',
        '{"data":[{"uid":1.50.2}]}',
    ]
    responses_df = raw(
        spark,
        "api_responses",
        *({"feed": "users", "status": 200, "body": body} for body in bodies),
    )
    assert to_sorted_rows(feed_records(responses_df, USERS), "uid", "username") == [
        (number, username) for number in sorted(numbers)
    ]


def test_failed_responses_and_malformed_lines_are_quarantined(
    spark, tmp_path, rough_dir
):
    jobs.extract_attendance(spark, rough_dir, work_dir=str(tmp_path / "extract"))
    failed_df = spark.read.parquet(
        str(tmp_path / "extract" / "responses" / "kept_in=quarantine")
    )
    expected_sql = """SELECT response_id, status FROM api_responses
        WHERE feed = 'attendance' AND (status IS DISTINCT FROM 200 OR json_object_in(body) IS NULL)
        AND request_key IN (SELECT showid FROM shows WHERE read_date(showdate) > '1980-01-01')"""
    assert (
        to_sorted_rows(failed_df, "response_id", "status")
        == to_sorted_rows(run_sql(rough_dir, to_standalone_sql(expected_sql)))
        != []
    )

    scanned_df = jobs.scan_ndjson_tolerant(spark, rough_dir, str(tmp_path / "scan"))
    [quarantine_dir] = (tmp_path / "scan").rglob("*quarantine*")
    bad_lines = to_sorted_rows(scanned_df.filter("bad_line IS NOT NULL"), "bad_line")
    assert (
        to_sorted_rows(spark.read.parquet(str(quarantine_dir)), "bad_line")
        == bad_lines
        != []
    )


def test_type_mismatch_in_recording_nulls_only_the_invalid_value(spark):
    body = json.dumps(
        {
            "tracks": [5, {"tags": [1], "position": "x", "slug": "tide"}],
            "date": "2012-09-15",
        }
    )
    responses_df = raw(
        spark, "api_responses", {"feed": "metadata", "status": 200, "body": body}
    )
    [recording] = feed_records(responses_df, METADATA).collect()
    assert (recording.date, recording.tracks[0]) == (date(2012, 9, 15), None)
    assert (recording.tracks[1].position, recording.tracks[1].slug) == (None, "tide")


def test_resumed_fetch_requests_only_missing_keys(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def stub_transport(feed, key):
        with call_log_path.open("a") as call_log:
            call_log.write(f"{key}\n")
        if key == "down":
            raise ConnectionError
        return 200, "{}"

    history = {"landed": (200, "{}"), "absent": (404, None), "cut-off": (200, "{")}
    responses = (
        {"feed": "metadata", "request_key": key, "status": status, "body": body}
        for key, (status, body) in history.items()
    )
    response_log = CommitFolder(spark, str(tmp_path / "log"))
    fetcher = Fetcher(
        stub_transport,
        response_log,
        raw(spark, "api_responses", *responses),
        pause_seconds=0,
    )
    keys = [*history, "new", "new", "down"]
    requests_df = create_small_dataframe(
        spark, [("metadata", key) for key in keys], "feed string, request_key string"
    )

    initial_states = dict(
        to_sorted_rows(fetcher.fetch_missing(requests_df), "request_key", "state")
    )
    assert initial_states == {
        "landed": "landed",
        "absent": "absent",
        "cut-off": "retry",
        "new": "new",
        "down": "new",
    }
    fetcher.fetch_missing(requests_df)
    assert sorted(call_log_path.read_text().split()) == [
        "cut-off",
        "down",
        "down",
        "new",
    ]
    assert to_sorted_rows(
        fetcher.responses().filter("request_key = 'down'"), "status"
    ) == [(None,), (None,)]


def test_fetcher_respects_max_in_flight(spark, tmp_path):
    lock_dir = tmp_path / "busy"

    def fail_on_concurrent_request(feed, key):
        lock_dir.mkdir()
        sum(range(500_000))
        lock_dir.rmdir()
        return 200, "{}"

    fetcher = Fetcher(
        fail_on_concurrent_request,
        CommitFolder(spark, str(tmp_path / "log")),
        max_in_flight=1,
        pause_seconds=0,
    )
    fetcher.fetch_missing(
        spark.range(40).selectExpr("'reviews' AS feed", "string(id) AS request_key")
    )
    assert to_sorted_rows(fetcher.responses(), "status") == [(200,)] * 40


def test_ingest_registers_csv_and_json_files_as_typed_views(spark, tmp_path):
    contents = {
        "users.csv": '\ufeffusername,uid\r\n"two\nlines",1\r\n',
        "notes.json": "",
        "gates.json": '{"gate": {"side": "east"}, "paid": true}\n{"gate":\n',
        "prices.csv": "count,price,paid,day,note\n1,2.5,true,2012-9-15,x\n,3,FALSE,,7\n",
        "README.txt": "not a feed",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    report_df = build_ingest_report(spark, ingest(spark, [str(tmp_path)]))

    counts = to_sorted_rows(report_df, "table_name", "row_count", "bad_lines")
    assert counts == [
        ("gates", 1, 1),
        ("notes", 0, 0),
        ("prices", 2, 0),
        ("users", 1, 0),
    ]
    assert to_sorted_rows(spark.table("users")) == [("1", "two\nlines", None)]
    assert spark.table("notes").columns == list(NOTES.fields)
    assert to_sorted_rows(spark.sql("SELECT gate.side, paid FROM gates")) == [
        ("east", True)
    ]
    assert [dtype for _, dtype in spark.table("prices").dtypes] == [
        "bigint",
        "double",
        "boolean",
        "date",
        "string",
    ]


def test_fields_differing_only_in_case_are_preserved(spark, tmp_path):
    (tmp_path / "gates.json").write_text(
        '{"gate": 1, "Gate": 2}\nnull\n{"GATE": 3, "at": [{"x": 4, "X": 5}]}\n'
    )
    [table] = load_tables(spark, [str(tmp_path)])
    assert to_sorted_rows(table.rows.selectExpr("to_json(struct(*))")) == [
        ('{"GATE":3,"at":[{"X":5,"x_1":4}]}',),
        ('{"Gate_1":2,"gate_2":1}',),
    ]


def test_recording_round_trips_through_landing_folder(spark, tmp_path):
    updated_at = datetime(2021, 3, 14, 7, 30, 0, 123456, tzinfo=UTC)
    recording = {
        "date": date(2021, 3, 4),
        "venue": {"latitude": math.inf},
        "tracks": [{"updated_at": updated_at}, None],
    }
    metadata_df = raw(spark, "metadata", recording)
    landing = LandingFolder(spark, str(tmp_path))
    assert landing.land(METADATA, metadata_df) == 1
    assert to_sorted_rows(landing.raw(METADATA)) == to_sorted_rows(metadata_df)


def test_large_csv_is_restored_as_part_files_with_headers(spark, tmp_path, as_if_large):
    csv_lines = ["username,uid", *(f'"a\r\nb",{uid}' for uid in range(40))]
    file_fields = {"folder": "run", "file_name": "users.csv"}
    rows = (
        file_fields | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(csv_lines, start=1)
    )
    [table] = load_tables(
        spark,
        restore_files(
            raw(spark, "landing_lines", *rows), str(tmp_path), lines_per_piece=5
        ),
    )
    assert len(list(tmp_path.rglob("part-*"))) > 1
    assert to_sorted_rows(table.rows, "uid", "username") == sorted(
        (str(uid), "a\r\nb") for uid in range(40)
    )
