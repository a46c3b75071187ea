"""Deduplicated attendance, as visits and fan-show pairs.

A visit is a fan (a non-empty uid) and a valid date; a fan-show pair is a fan and a show ID. Each task
deduplicates its rows before the shuffle. Regardless of input skew, a fan then has at most one visit
per calendar day and one pair per show, so their rows fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    sort_array,
    struct,
)

from stagedoor.functions.values import is_non_empty
from stagedoor.models.hearings import TYPICAL_SONGS_PER_SHOW
from stagedoor.operators.sizing import has_small_input, repartition_for_fanout
from stagedoor.storage.scratch import materialize

FAN_ID_COLUMN = "distinct_id"


def collect_fan_dates(attendance: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``dates`` for each fan with at least one visit."""
    return _collect_set_per_fan(attendance, "showdate", "dates").filter(
        array_size("dates") > 0
    )


def collect_fan_shows(attendance: DataFrame) -> DataFrame:
    """Collect each fan's sorted, distinct show IDs as ``shows``."""
    return _collect_set_per_fan(attendance, "showid", "shows")


def visits(attendance: DataFrame) -> DataFrame:
    """Return one row per fan and ``show_date``, partitioned by fan so later per-fan operations avoid a shuffle.

    The partition count allows for the fan-out from visits to songs.
    """
    valid_attendance = attendance.filter(
        is_non_empty("uid") & col("showdate").isNotNull()
    ).select("uid", "showdate")
    return repartition_for_fanout(
        valid_attendance.toDF(FAN_ID_COLUMN, "show_date").distinct(),
        FAN_ID_COLUMN,
        growth=TYPICAL_SONGS_PER_SHOW,
    )


def get_fan_show_pairs(attendance: DataFrame) -> DataFrame:
    """Return one row per fan and ``show_id``, partitioned by fan like ``visits``."""
    return repartition_for_fanout(
        get_balanced_fan_show_pairs(attendance),
        FAN_ID_COLUMN,
        growth=TYPICAL_SONGS_PER_SHOW,
    )


def get_balanced_fan_show_pairs(attendance: DataFrame) -> DataFrame:
    """Return one row per fan and ``show_id``, distributing each fan's rows across partitions to avoid skew."""
    valid_attendance = attendance.filter(
        is_non_empty("uid") & col("showid").isNotNull()
    ).select("uid", "showid")
    return valid_attendance.toDF(FAN_ID_COLUMN, "show_id").distinct()


def signups(users: DataFrame) -> DataFrame:
    """Return the earliest signup date as ``joined`` for each fan with a valid signup timestamp."""
    by_fan = users.filter(is_non_empty("uid")).groupBy(col("uid").alias(FAN_ID_COLUMN))
    return by_fan.agg(F.min("date_joined").cast("date").alias("joined")).filter(
        "joined IS NOT NULL"
    )


def join_occurrences(attendance: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Join visits or fan-show pairs to ``occurrences`` on date or show, keeping the result partitioned by fan.

    The output is much larger than the input, so it is never shuffled. Occurrences from a large table are materialized
    as one array per join key. If still too large to broadcast, the arrays are joined and repartitioned before exploding.
    """
    join_keys = [name for name in attendance.columns if name != FAN_ID_COLUMN]
    if has_small_input(occurrences):
        return attendance.join(broadcast(occurrences), join_keys)
    payload = struct(*(name for name in occurrences.columns if name not in join_keys))
    occurrence_arrays = materialize(
        occurrences.groupBy(*join_keys).agg(collect_list(payload).alias("_occurred"))
    )
    if has_small_input(occurrence_arrays):
        joined = attendance.join(broadcast(occurrence_arrays), join_keys)
    else:
        joined = repartition_for_fanout(
            attendance.join(occurrence_arrays, join_keys),
            FAN_ID_COLUMN,
            growth=TYPICAL_SONGS_PER_SHOW,
        )
    return joined.select(*join_keys, FAN_ID_COLUMN, inline("_occurred"))


def compute_exposure(
    attendance: DataFrame, occurrences: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the distinct ``fans`` who attended an occurrence of each key, and their total ``encounters`` with it.

    ``attendance`` holds visits or fan-show pairs. ``occurrences`` holds each key's count per date or show in ``times``.
    """
    per_fan = (
        join_occurrences(attendance, occurrences)
        .groupBy(FAN_ID_COLUMN, *keys)
        .agg(F.sum("times").alias("times"))
    )
    return per_fan.groupBy(*keys).agg(
        F.sum("times").alias("encounters"), count("*").alias("fans")
    )


def _collect_set_per_fan(
    attendance: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    by_fan = attendance.filter(is_non_empty("uid")).groupBy(
        col("uid").alias(FAN_ID_COLUMN)
    )
    return by_fan.agg(sort_array(collect_set(value_col)).alias(output_col))
