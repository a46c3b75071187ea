"""Tests that in-memory operations scale their task count with input size, regardless of the session's partition count."""

from __future__ import annotations

import re
from fractions import Fraction

import pytest

from stagedoor.operators import similarity, sizing
from stagedoor.registry import all_jobs
from stagedoor.sources.tables import read_raw_table
from stagedoor.sql_specs import get_spec_sql
from tests.support import assert_same_rows, to_sorted_rows, run_sql, settings


@pytest.fixture
def tasks_by(spark, rough_dir, monkeypatch, capsys):
    """Return a function that runs a job and reports the partition counts of its shuffles on a given key.

    The per-task memory budget is patched so that the attendance table fills exactly one task.
    """
    attendance_df = read_raw_table(spark, rough_dir, "attendance")
    monkeypatch.setattr(sizing, "_HELD_BYTES", sizing.get_input_bytes(attendance_df))

    def get_shuffle_partition_counts(job_name: str, *key_columns: str) -> set[int]:
        result_df = all_jobs()[job_name](spark, rough_dir)
        result_df.explain()
        key_pattern = "".join(rf"{column}#\d+L?, " for column in key_columns)
        partition_counts = re.findall(
            rf"hashpartitioning\({key_pattern}(\d+)\)", capsys.readouterr().out
        )
        assert_same_rows(result_df, run_sql(rough_dir, get_spec_sql(job_name)))
        return set(map(int, partition_counts))

    return get_shuffle_partition_counts


@pytest.fixture(params=["recordings", "their songs too"])
def too_large_to_broadcast(request, spark, rough_dir):
    metadata_bytes = sizing.get_input_bytes(
        read_raw_table(spark, rough_dir, "metadata")
    )
    threshold_bytes = metadata_bytes - 1 if request.param == "recordings" else 0
    with settings(
        spark,
        {
            sizing.SMALL_INPUT_SETTING: str(threshold_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def test_minhash_signatures_unique_to_one_set_are_not_materialized(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = similarity.materialize
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    sets_df = spark.range(30).selectExpr(
        "id AS owner", "if(id = 1, 1, id * 100) AS first"
    )
    sets_df = sets_df.selectExpr("owner", "sequence(first, first + 19) AS items")
    assert to_sorted_rows(
        similarity.find_similar_sets_minhash(sets_df, 5, Fraction(7, 10)).links
    ) == [(0, 1, 19, 21)]
    signature_group_dfs = [
        df.select("signer.group").distinct()
        for df in materialized_dfs
        if "signature" in df.columns
    ]
    assert [to_sorted_rows(df) for df in signature_group_dfs] == [[(0,), (1,)]]
