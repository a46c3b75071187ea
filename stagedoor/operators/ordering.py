"""Cumulative sums, lags and row numbers for groups of any size.

A window sorts each group in one task. When a group is too large for that, the rows are
range-partitioned by the sort order instead. Each partition is processed independently, and a single
summary row per partition carries the state over to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from stagedoor.functions import ColumnOrName
from stagedoor.functions.values import zero_if_null
from stagedoor.operators.combine import null_safe_join
from stagedoor.operators.sizing import (
    apply_by_group_size,
    get_shuffle_partitions,
    repartition_for_fanout,
)
from stagedoor.storage.scratch import materialize, shared_folder

MIN_COPIES_PER_CHUNK = 1_000
MAX_CHUNKS_PER_ROW = 100_000

_RANGE_ID_COLUMN = "_range"
# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    weight: ColumnOrName,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    large: bool | None = None,
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows in each group.

    ``large`` indicates whether the groups are too large for one task; by default it is estimated from the data.
    """
    if large is None:
        return apply_by_group_size(
            df,
            keys,
            lambda subset, is_large: with_exclusive_cumsum(
                subset, output_col, weight, keys, order_by, is_large
            ),
        )
    if not large:
        return df.withColumn(output_col, _exclusive_cumsum(weight, keys, order_by))
    partitioned = _partition_by_range(df, keys, order_by)
    range_keys = [_RANGE_ID_COLUMN, *keys]
    totals = partitioned.groupBy(*range_keys).agg(F.sum(weight).alias("_total"))
    carryover = totals.select(
        *range_keys,
        _exclusive_cumsum("_total", keys, [_RANGE_ID_COLUMN]).alias("_carried"),
    ).filter("_carried != 0")
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df), _RANGE_ID_COLUMN
    )
    local_sums = repartitioned.withColumn(
        output_col, _exclusive_cumsum(weight, range_keys, order_by)
    )
    return (
        _join_carryover(local_sums, carryover, range_keys)
        .withColumn(output_col, col(output_col) + zero_if_null("_carried"))
        .drop("_carried")
    )


def with_lag(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    large: bool | None = None,
) -> DataFrame:
    """Add the previous row's ``value`` per group, null for the first row. See ``with_exclusive_cumsum`` for ``large``."""
    if large is None:
        return apply_by_group_size(
            df,
            keys,
            lambda subset, is_large: with_lag(
                subset, output_col, value, keys, order_by, is_large
            ),
        )
    if not large:
        return df.withColumn(output_col, lag(value).over(_window(keys, order_by)))
    partitioned = _partition_by_range(df, keys, order_by)
    range_keys = [_RANGE_ID_COLUMN, *keys]
    range_window = _window(range_keys, order_by)
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df), _RANGE_ID_COLUMN
    )
    local_lags = repartitioned.withColumns(
        {
            output_col: lag(value).over(range_window),
            "_place": row_number().over(range_window),
        }
    )
    last_values = local_lags.groupBy(*range_keys).agg(
        max_by(value, "_place").alias("_last")
    )
    carryover = last_values.select(
        *range_keys,
        lag("_last").over(_window(keys, [_RANGE_ID_COLUMN])).alias("_carried"),
    )
    joined = _join_carryover(
        local_lags, carryover.filter("_carried IS NOT NULL"), range_keys
    )
    previous = when(col("_place") == 1, col("_carried")).otherwise(col(output_col))
    return joined.withColumn(output_col, previous).drop("_carried", "_place")


def sort_with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort globally and add a 1-based row number. Each partition holds one contiguous, sorted range.

    Ties are broken by source partition id, so a heavily skewed sort key can span several tasks.
    """
    shared_folder(df.sparkSession)
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    numbered = sorted_df.withColumns(
        {_RANGE_ID_COLUMN: spark_partition_id(), output_col: row_index + 1}
    ).checkpoint()
    partition_counts = numbered.groupBy(_RANGE_ID_COLUMN).agg(count("*").alias("_rows"))
    offsets = partition_counts.select(
        _RANGE_ID_COLUMN,
        _exclusive_cumsum("_rows", [], [_RANGE_ID_COLUMN]).alias("_carried"),
    )
    return (
        _join_carryover(numbered, offsets, [_RANGE_ID_COLUMN])
        .withColumn(output_col, col(output_col) + col("_carried"))
        .drop("_carried")
    )


def repeat_rows(
    df: DataFrame, output_col: str, count_col: str, large: bool = False
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbering the copies from 1 in ``output_col``.

    For ``large`` counts, the work is split into chunks that are repartitioned across all tasks before exploding.
    """
    if not large:
        return df.withColumn(output_col, explode(sequence(lit(1), count_col)))
    chunk_size = greatest(
        ceil(col(count_col) / MAX_CHUNKS_PER_ROW), lit(MIN_COPIES_PER_CHUNK)
    )
    chunks = df.withColumn("_first", explode(sequence(lit(1), count_col, chunk_size)))
    chunk_end = least(col("_first") + chunk_size - 1, col(count_col))
    return (
        repartition_for_fanout(chunks)
        .withColumn(output_col, explode(sequence("_first", chunk_end)))
        .drop("_first")
    )


def _window(keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _exclusive_cumsum(
    weight: ColumnOrName, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    return zero_if_null(
        F.sum(weight).over(
            _window(keys, order_by).rowsBetween(Window.unboundedPreceding, -1)
        )
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give every consumer the same partitioning.
    partitioned = df.repartitionByRange(get_shuffle_partitions(df), *keys, *order_by)
    return materialize(partitioned.withColumn(_RANGE_ID_COLUMN, spark_partition_id()))


def _join_carryover(
    df: DataFrame, carryover: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    # Only a range's first group can continue from an earlier range, so the broadcast has at most one row per partition.
    return null_safe_join(df, broadcast(carryover), join_keys, "left").drop(
        _RANGE_ID_COLUMN
    )
