"""Compare sketch-based approximate aggregates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from stagedoor.analytics import jobs
from stagedoor.sources.tables import read_typed_feed
from stagedoor.sql_specs import get_spec_sql
from tests.support import to_sorted_rows, run_sql


@pytest.fixture(params=["stored", "rough"])
def data_dir(request, data_root, rough_dir):
    return rough_dir if request.param == "rough" else f"{data_root}/sf0.1"


def assert_close(estimated: dict, exact: dict) -> None:
    assert estimated == pytest.approx(exact, rel=0.04, abs=1)


def test_listener_counts_are_within_tolerance_and_listen_counts_are_exact(
    spark, data_dir
):
    estimated = jobs.approx_song_listeners(spark, data_dir).toArrow()
    exact = run_sql(data_dir, get_spec_sql("exact_song_listeners"))
    assert to_sorted_rows(estimated, "track_slug", "hearings") == to_sorted_rows(
        exact, "track_slug", "hearings"
    )
    assert_close(
        *(
            dict(to_sorted_rows(table, "track_slug", "listeners"))
            for table in (estimated, exact)
        )
    )


def test_yearly_rollup_deduplicates_fans_across_months(spark, data_dir):
    fans_by_period = defaultdict(Counter)
    for fan_id, day in to_sorted_rows(
        read_typed_feed(spark, data_dir, "attendance"), "uid", "showdate"
    ):
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all") if fan_id and day else ():
            fans_by_period[period][fan_id] += 1
    estimated = jobs.approx_reach_rollup(spark, data_dir).toArrow()
    attendance_counts = {
        period: fans.total() for period, fans in fans_by_period.items()
    }
    assert (
        dict(to_sorted_rows(estimated, "period", "attendance_rows"))
        == attendance_counts
    )
    assert_close(
        dict(to_sorted_rows(estimated, "period", "fans")),
        {period: len(fans) for period, fans in fans_by_period.items()},
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    totals = dict(to_sorted_rows(run_sql(data_dir, get_spec_sql("listening_totals"))))
    estimated = to_sorted_rows(jobs.approx_listening_percentiles(spark, data_dir))
    assert len(estimated) == 5 * len(totals)
    for era, percentile, fan_count, value in estimated:
        assert fan_count == len(totals[era])
        assert value in totals[era]
        assert 100 * bisect_left(totals[era], value) / fan_count <= percentile + 0.1
        assert 100 * bisect_right(totals[era], value) / fan_count >= percentile - 0.1
