"""Tests for the file layout of the streaming event store."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq

from stagedoor.session import STATE_STORE_SETTING, create_isolated_session
from stagedoor.sql_specs import get_spec_sql
from stagedoor.storage import scratch
from stagedoor.streaming import events
from stagedoor.streaming.jobs import stream_event_store
from tests.support import assert_same_rows, run_sql, write_tables


def test_event_files_are_sorted_by_date_and_staged_attendance_is_deleted(
    spark, tmp_path, monkeypatch
):
    days = [date(2012, 9, day) for day in (13, 14, 15, 16)]
    shows = [{"showid": str(day), "showdate": str(day)} for day in days]
    tables = {
        "shows": shows,
        "metadata": [
            {"date": day, "tracks": [{"position": 1}, {"position": 2}]} for day in days
        ],
        "attendance": [show | {"uid": str(fan)} for show in shows for fan in range(30)],
    }
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    assert (
        stream_event_store(spark, write_tables(tmp_path / "data", tables)).count()
        == 4 * 30 * 3
    )

    output_paths = list(tmp_path.glob("shared/stagedoor-stream-*/*/*.parquet"))
    dates_per_file = [
        pq.ParquetFile(path).read()["show_id"].to_pylist() for path in output_paths
    ]
    assert any(dates_per_file) and dates_per_file == list(map(sorted, dates_per_file))
    assert not list(tmp_path.glob("shared/stagedoor-claims-*"))


def test_state_store_defaults_to_rocksdb(spark, rough_dir, monkeypatch):
    def catch_up_spy(stream, *args):
        providers.add(
            stream.sparkSession.conf.get(STATE_STORE_SETTING).rpartition(".")[2]
        )
        original_catch_up(stream, *args)

    session = create_isolated_session(spark)
    providers = set()
    original_catch_up = events.catch_up
    session.conf.unset(STATE_STORE_SETTING)
    monkeypatch.setattr(events, "catch_up", catch_up_spy)
    assert_same_rows(
        stream_event_store(session, rough_dir),
        run_sql(rough_dir, get_spec_sql("stream_event_store")),
    )
    assert (providers, session.conf.get(STATE_STORE_SETTING, None)) == (
        {"RocksDBStateStoreProvider"},
        None,
    )
