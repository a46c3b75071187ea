from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from stagedoor.delivery import jobs, records
from stagedoor.operators.combine import create_small_dataframe
from tests.support import raw, to_sorted_rows

EVENT_SCHEMA = "event string, distinct_id string, time timestamp_ntz, insert_id string"
MIN_EVENT_TIME = datetime(2000, 1, 1, 5)


@pytest.fixture
def models_dir(spark, tmp_path) -> str:
    """Write three event files of four rows each, two profile files, an empty model and a model with no delivery route."""
    event_rows = [
        ("attended show", str(fan_id), MIN_EVENT_TIME, "id") for fan_id in range(12)
    ]
    profile_rows = [(fan_id, "Ann") for fan_id in ["", *"12345"]]
    models = {
        "attend_events": create_small_dataframe(spark, event_rows, EVENT_SCHEMA),
        "review_events": create_small_dataframe(spark, [], EVENT_SCHEMA),
        "user_profiles": create_small_dataframe(
            spark, profile_rows, "distinct_id string, name string"
        ),
        "tours": spark.range(1),
    }
    for name, df in models.items():
        df.coalesce(1).write.option("maxRecordsPerFile", 4).parquet(
            str(tmp_path / "models" / name)
        )
    part_file = next((tmp_path / "models" / "user_profiles").glob("part-*"))
    part_file.rename(part_file.with_name("more fans+1.parquet"))
    return str(tmp_path / "models")


def make_logging_client(log_path: Path, outage_marker: Path):
    """Return a fake client that logs calls to a file and fails on fan 7's records while the outage marker exists."""

    def log_call(*call):
        with log_path.open("a") as file:
            file.write(json.dumps(call) + "\n")

    def import_records(record_type, payloads):
        if outage_marker.exists() and any(
            '"distinct_id":"7"' in payload for payload in payloads
        ):
            raise ConnectionError("out of service")
        log_call(record_type, payloads)

    def delete_all(record_type, group_key=None):
        log_call("delete", [group_key or record_type])

    return SimpleNamespace(import_records=import_records, delete_all=delete_all)


def read_logged_calls(log_path: Path) -> list:
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_event_record_omits_nulls_and_uses_reserved_names_for_valid_coordinates(spark):
    schema = f"{EVENT_SCHEMA}, latitude double, longitude double, username string, review string"
    event_df = create_small_dataframe(
        spark,
        [("attended show", "1", MIN_EVENT_TIME, "id", 44.5, 0.0, "", None)],
        schema,
    )
    [(record,)] = to_sorted_rows(
        records.event_records(records.reserve_coordinates(event_df)), "record"
    )
    properties = {
        "distinct_id": "1",
        "time": 946_702_800_000,
        "insert_id": "id",
        "username": "",
    }
    coordinates = {"$latitude": 44.5, "longitude": 0.0}
    assert json.loads(record) == {
        "event": "attended show",
        "properties": properties | coordinates,
    }


def test_profile_records_contain_exactly_the_populated_properties(spark, rough_dir):
    for row in jobs.group_records(spark, rough_dir).collect():
        record = json.loads(row.record)
        assert ",".join(sorted(record.pop("properties"))) == row.property_names
        assert record == {"group_key": row.group_key, "distinct_id": row.distinct_id}
    for row in jobs.user_records(spark, rough_dir).collect():
        record = json.loads(row.record)
        assert set(record.pop("properties")) == {
            name for name in ("name", "created", "email") if row[name] is not None
        }
        assert record == {"distinct_id": row.distinct_id}


def test_records_and_quarantined_events_are_written_to_output_dir(
    spark, tmp_path, rough_dir
):
    groups_df = jobs.group_records(spark, rough_dir, str(tmp_path / "groups"))
    lines_df = spark.read.text(str(tmp_path / "groups"))
    assert to_sorted_rows(lines_df, "group_key", "value") == to_sorted_rows(
        groups_df, "group_key", "record"
    )
    users_df = jobs.user_records(spark, rough_dir, str(tmp_path / "users"))
    assert to_sorted_rows(spark.read.text(str(tmp_path / "users"))) == to_sorted_rows(
        users_df, "record"
    )

    rejected_df = jobs.rejected_events(spark, rough_dir, str(tmp_path / "held"))
    quarantined_df = spark.read.parquet(str(tmp_path / "held"))
    assert (
        to_sorted_rows(quarantined_df, *rejected_df.columns)
        == to_sorted_rows(rejected_df)
        != []
    )
    assert {"insert_id", "era", "review"} <= set(quarantined_df.columns)
