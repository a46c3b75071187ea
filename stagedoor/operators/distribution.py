"""Compute exact percentiles and ranks from a histogram, without holding any group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from stagedoor.operators.combine import null_safe_join
from stagedoor.operators.ordering import with_exclusive_cumsum


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count (``rows``), cumulative count (``through``) and key ``total`` per key and non-null ``value``."""
    non_null = df.filter(col(value_col).isNotNull())
    value_counts = non_null.groupBy(*keys, col(value_col).alias("value")).agg(
        count("*").alias("rows")
    )
    totals = value_counts.groupBy(*keys).agg(F.sum("rows").alias("total"))
    cumulative = with_exclusive_cumsum(
        value_counts, "through", "rows", keys, ["value"]
    ).withColumn("through", expr("through + rows"))
    return null_safe_join(cumulative, totals, keys)


def percentile(percent: int) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative percentage is at least ``percent``."""
    return F.min(when(col("through") * 100 >= col("total") * percent, col("value")))


def median() -> Column:
    """Aggregate a histogram to its median, averaging the two middle values when the row count is even."""
    upper_median = F.min(when(col("through") * 2 > col("total"), col("value")))
    return (percentile(50).cast("double") + upper_median) / 2


def with_rank(df: DataFrame, output_col: str, value_col: str) -> DataFrame:
    """Add a descending rank: one plus the number of rows with a greater, non-null ``value_col``."""
    value_counts = df.groupBy(value_col).agg(count("*").alias("_rows"))
    ranks = with_exclusive_cumsum(
        value_counts, output_col, "_rows", [], [desc(value_col)]
    )
    return df.join(
        ranks.select(value_col, (col(output_col) + 1).alias(output_col)), value_col
    ).select(*df.columns, output_col)
