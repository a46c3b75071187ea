"""Test how the file layout of a joined table affects read parallelism."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from stagedoor.models.jobs import join_feeds
from stagedoor.operators.sizing import LARGE_GROUP_SETTING
from stagedoor.sql_specs import get_spec_sql
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    settings,
    write_tables,
)


def test_join_output_for_skewed_key_is_split_across_partitions(spark, tmp_path):
    empty_uid_rows = [{"uid": "", "username": str(i)} for i in range(40)]
    data_dir = write_tables(
        tmp_path, {"attendance": empty_uid_rows, "users": empty_uid_rows}
    )
    with settings(
        spark, {LARGE_GROUP_SETTING: "100", "spark.sql.files.maxPartitionBytes": "8m"}
    ):
        joined_df = join_feeds(spark, data_dir)
        assert max(
            to_sorted_rows(joined_df.groupBy(spark_partition_id()).count(), "count")
        ) <= (200,)
    assert_same_rows(joined_df, run_sql(data_dir, get_spec_sql("join_feeds")))
