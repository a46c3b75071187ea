"""Per-key deduplication and top-N selection, independent of input row order.

Rows are reduced map-side before the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, struct

from stagedoor.functions import ColumnOrName


def nulls_last(*columns: str) -> Column:
    """Build a struct sort key that orders by ``columns`` ascending, nulls last."""
    fields = (f"`{name}` IS NULL AS `_no_{name}`, `{name}`" for name in columns)
    return expr(f"struct({', '.join(fields)})")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` and then all other columns, nulls last.

    If given, ``count`` names an extra column holding the number of input rows per key.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
    aggregated = df.groupBy(*keys).agg(
        F.min(nulls_last(*sort_cols)).alias("_row"), F.count("*").alias("_rows")
    )
    return aggregated.selectExpr(
        *_unpack_row_exprs(df, keys), *([f"_rows AS `{count}`"] if count else [])
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` and then all other columns, nulls first."""
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*sort_cols)).alias("_row"))
        .selectExpr(*_unpack_row_exprs(df, keys))
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``."""
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    # Cast after filtering; otherwise Spark would not push the limit down before the shuffle.
    return ranked.filter(col("place") <= limit).withColumn(
        "place", col("place").cast("bigint")
    )


def _unpack_row_exprs(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns]
