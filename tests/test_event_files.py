"""Test the Parquet file layout of event tables."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from stagedoor.models import events
from stagedoor.models.jobs import event_log
from stagedoor.sources.tables import read_typed_feeds
from tests.support import assert_same_rows


def test_event_log_is_complete_and_filterable_without_dictionary_encoding_long_strings(
    spark, rough_dir, tmp_path
):
    event_log(spark, rough_dir, str(tmp_path))
    row_group = max(
        map(pq.read_metadata, tmp_path.glob("*.parquet")),
        key=lambda footer: footer.num_rows,
    ).row_group(0)
    chunks = {
        chunk.path_in_schema: chunk
        for chunk in map(row_group.column, range(row_group.num_columns))
    }
    assert (
        chunks["insert_id"].compression,
        chunks["insert_id"].has_dictionary_page,
    ) == ("ZSTD", False)
    assert {name for name, chunk in chunks.items() if chunk.is_stats_set} == {
        "event",
        "time",
    }

    expected_df = events.event_log(
        *read_typed_feeds(spark, rough_dir, *events.EVENT_FEEDS)
    )
    written_df = spark.read.parquet(str(tmp_path))
    predicate = (col("performance_id") > "") & col("rating").isNull()
    assert_same_rows(written_df, expected_df.toArrow())
    assert_same_rows(
        written_df.filter(predicate), expected_df.filter(predicate).toArrow()
    )
