"""An inner join that uses salting to handle keys that are skewed on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from stagedoor.functions import quoted
from stagedoor.operators.combine import make_names_unique
from stagedoor.operators.sizing import (
    broadcast_if_small,
    get_large_group_threshold,
    repartition_for_fanout,
)
from stagedoor.storage.scratch import materialize


def join_all_columns(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join two DataFrames, keeping all columns and suffixing duplicate names with '_1', '_2' and so on.

    Spark detects skew by input size in bytes, so it misses keys with few input rows but a very large
    join output. These keys are salted across a grid of tasks: each side is split into salt buckets,
    and every bucket is joined to every bucket on the other side.
    """
    if on not in left.columns or on not in right.columns:
        raise ValueError(f"both tables need a column named {on!r}")
    output_columns = make_names_unique(left.columns + right.columns)
    left, right = (
        df.select(
            col(quoted(on)).alias("key"), struct(*map(quoted, df.columns)).alias(side)
        )
        for side, df in (("left", left), ("right", right))
    )
    salt_grids = materialize(
        _plan_salt_grids(left, right, get_large_group_threshold(left))
    )
    if salt_grids.isEmpty():
        joined = left.join(right, "key")
    else:
        salt_grids = broadcast_if_small(salt_grids)
        non_skewed = left.join(salt_grids, "key", "left_anti").join(right, "key")
        salted_sides = (
            _salt_join_side(left, salt_grids, "left", "right"),
            _salt_join_side(right, salt_grids, "right", "left"),
        )
        skewed = salted_sides[0].join(
            salted_sides[1], ["key", "left_strip", "right_strip"]
        )
        joined = non_skewed.unionByName(skewed.select(*non_skewed.columns))
    return joined.select("left.*", "right.*").toDF(*output_columns)


def _plan_salt_grids(left: DataFrame, right: DataFrame, max_pairs: int) -> DataFrame:
    """Return salt bucket counts per side for many-to-many keys whose join output is too large for one task."""
    key_counts = [
        df.groupBy("key").agg(count("*").cast("double").alias(df.columns[1]))
        for df in (left, right)
    ]
    skewed_keys = (
        key_counts[0]
        .filter("left > 1")
        .join(key_counts[1].filter("right > 1"), "key")
        .filter(f"left * right > {max_pairs}")
    )

    def build_bucket_count_expr(side: str, other_side: str) -> str:
        return f"ceil({side} * least({other_side}, sqrt({max_pairs})) / {max_pairs}) AS {side}_strips"

    return skewed_keys.selectExpr(
        "key",
        build_bucket_count_expr("left", "right"),
        build_bucket_count_expr("right", "left"),
    )


def _salt_join_side(
    df: DataFrame, salt_grids: DataFrame, side: str, other_side: str
) -> DataFrame:
    # Salt by row position so duplicate rows are distributed too. Materialize so retries see the same salt values.
    salt = pmod(xxhash64(monotonically_increasing_id()), col(f"{side}_strips"))
    salted = materialize(df.join(salt_grids, "key").withColumn(f"{side}_strip", salt))
    replicated = salted.selectExpr(
        "key",
        side,
        f"{side}_strip",
        f"explode(sequence(0L, {other_side}_strips - 1)) AS {other_side}_strip",
    )
    return repartition_for_fanout(replicated, "key", "left_strip", "right_strip")
