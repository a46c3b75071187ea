from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from stagedoor.operators.ranges import repartition_by_range_packed
from tests.support import to_sorted_rows


@pytest.mark.parametrize("key_type", ["timestamp_ntz", "timestamp", "date", "string"])
def test_packed_range_partitioning_orders_partitions_splits_skewed_keys_and_preserves_rows(
    spark, key_type
):
    day_offset_expr = (
        "CASE WHEN id % 5 = 0 THEN null WHEN id % 5 < 3 THEN 50 ELSE id % 101 END"
    )
    key_expr = f"cast(date'2020-01-01' + int({day_offset_expr}) AS {key_type}) AS key"
    df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "id", key_expr, "array(struct(id / 7 AS part), null) AS nested"
    )
    partitioned_df = repartition_by_range_packed(
        df, "key", xxhash64("id"), 6, 3000
    ).withColumn("range", spark_partition_id())
    table = partitioned_df.toArrow()
    assert to_sorted_rows(table, *df.columns) == to_sorted_rows(df)
    partition_ids = table.sort_by([("key", "ascending"), ("range", "ascending")])[
        "range"
    ].to_pylist()
    assert (
        partition_ids == sorted(partition_ids)
        and max(map(partition_ids.count, range(6))) < 1000
    )
