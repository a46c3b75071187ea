"""Size heuristics for choosing between execution plans. They never affect results."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from stagedoor.operators.combine import null_safe_join
from stagedoor.storage.scratch import materialize

SMALL_INPUT_SETTING = "spark.stagedoor.smallInputBytes"
LARGE_GROUP_SETTING = "spark.stagedoor.largeGroupRows"
_DEFAULTS = {SMALL_INPUT_SETTING: 8 * 1024 * 1024, LARGE_GROUP_SETTING: 300_000}

# Expected number of sampled rows for a group exactly at the large-group threshold.
_PROBE_ROWS = 100
# Target bytes, measured as stored size, for a task that holds its rows in memory.
_HELD_BYTES = 8 * 1024 * 1024
# The value Spark reports when a table's size is unknown.
_UNKNOWN_BYTES = 2**63 - 1

SALT_COLUMN = "_lane"


def get_input_bytes(rows: DataFrame) -> int:
    """Return the stored size of the largest source table in the plan, without triggering a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def has_small_input(rows: DataFrame) -> bool:
    return get_input_bytes(rows) <= _get_int_setting(rows, SMALL_INPUT_SETTING)


def get_large_group_threshold(rows: DataFrame) -> int:
    """Return the maximum number of rows per key that a single task should handle."""
    return _get_int_setting(rows, LARGE_GROUP_SETTING)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at the default parallelism for small inputs."""
    spark = rows.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if has_small_input(rows)
        else num_partitions
    )


def repartition_for_fanout(rows: DataFrame, *keys: str, growth: int = 0) -> DataFrame:
    """Repartition ahead of a fan-out, by ``keys`` if given and round-robin otherwise.

    AQE coalesces partitions based on input size; an explicit partition count prevents that. If the
    tasks will hold about ``growth`` times the input in memory, the count scales with the input size.
    """
    input_bytes = get_input_bytes(rows) if growth else 0
    min_partitions = (
        math.ceil(input_bytes * growth / _HELD_BYTES)
        if input_bytes < _UNKNOWN_BYTES
        else 0
    )
    return rows.repartition(max(get_shuffle_partitions(rows), min_partitions), *keys)


def repartition_with_salt(
    rows: DataFrame, key: str, salt_by: str, growth: int = 1
) -> DataFrame:
    """Repartition materialized rows by ``key`` and an added ``SALT_COLUMN``, which splits hot keys by ``salt_by``.

    Adjacent rows with the same key stay together, so they compress far better than rows partitioned by all
    columns. Any later grouping that includes the key and the salt needs no further shuffle.
    """
    return repartition_for_fanout(
        with_salt(rows, key, salt_by), key, SALT_COLUMN, growth=growth
    )


def with_salt(rows: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Add ``SALT_COLUMN``, which uses a hash of ``salt_by`` to split any ``key`` too large for one task."""
    salt_counts = rows.groupBy(key).agg(
        ceil(count("*") / get_large_group_threshold(rows)).alias(SALT_COLUMN)
    )
    joined = null_safe_join(
        rows, broadcast(salt_counts.filter(col(SALT_COLUMN) > 1)), [key], "left"
    )
    return joined.withColumn(
        SALT_COLUMN, pmod(xxhash64(salt_by), coalesce(SALT_COLUMN, lit(1)))
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a single-source lookup if its source table is small; otherwise let Spark choose.

    Spark's size estimates ignore exploded arrays, so without the hint it may broadcast the exploded side instead.
    """
    return broadcast(lookup) if has_small_input(lookup) else lookup


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. The scan already splits large inputs."""
    if rows.isStreaming or not has_small_input(rows):
        return rows
    return repartition_for_fanout(rows)


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    growth: int = 1,
) -> DataFrame:
    """Apply ``transform(rows, large)`` separately to groups that fit in one task and groups that do not.

    ``growth`` is the approximate number of rows the transform produces per input row. Groups are
    classified by sampling the keys, and a group is never split between the two paths.
    """
    if get_input_bytes(rows) * growth <= _get_int_setting(rows, SMALL_INPUT_SETTING):
        return transform(rows, False)
    threshold = max(2, get_large_group_threshold(rows) // growth)
    fraction = min(1.0, _PROBE_ROWS / threshold)
    sample_counts = (
        rows.select(*keys)
        .sample(fraction, seed=1)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    large_groups = sample_counts.filter(col("_rows") > threshold * fraction)
    if large_groups.isEmpty():
        return transform(rows, False)
    if not keys:
        return transform(rows, True)
    # Materialize so that both sides of the split use the same keys.
    large_keys = materialize(large_groups)
    regular_df, large_df = (
        null_safe_join(rows, large_keys, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return transform(regular_df, False).unionByName(transform(large_df, True))


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))
