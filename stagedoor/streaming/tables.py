"""Run a stream over all available data and write each micro-batch exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from stagedoor.operators.combine import null_safe_join, union_by_name
from stagedoor.operators.sizing import broadcast_if_small
from stagedoor.operators.survivors import last_per_key, nulls_last
from stagedoor.session import (
    SESSION_DEFAULTS,
    STATE_STORE_SETTING,
    rebind_to_session,
    create_isolated_session,
)
from stagedoor.storage import files
from stagedoor.storage.buckets import BUCKET_ROWS, BucketedFolder
from stagedoor.storage.commits import COMMIT_COLUMN, CommitFolder
from stagedoor.storage.scratch import materialize

# Written to each compacted commit to record the ID of the earliest batch it covers.
_MERGE_MANIFEST_FILE = "_merged_from.json"


def catch_up(
    stream: DataFrame, root: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handle`` on the rows added or updated since the checkpoint under ``root``, then stop."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/_progress"
    )
    writer.foreachBatch(handle).trigger(availableNow=True).start().awaitTermination()


def with_disk_state_store(stream: DataFrame) -> DataFrame:
    """Use RocksDB to keep streaming state off the executor heap, unless the session already configures a state store."""
    spark = stream.sparkSession
    if spark.conf.get(STATE_STORE_SETTING, None):
        return stream
    settings = {
        STATE_STORE_SETTING: SESSION_DEFAULTS[STATE_STORE_SETTING],
        # Tracking the row count would cost an extra lookup per key.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    return rebind_to_session(create_isolated_session(spark, settings), stream)


def deduplicate_stream(stream: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Emit one row per key (all columns by default), in the batch where the key first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key
    does not overload one task. All rows in a batch share the same timestamp, even on a retry.
    If a key has several rows in that batch, the first one ordered by the non-key columns is kept.
    """
    key = key or stream.columns
    value_columns = [name for name in stream.columns if name not in key]
    is_new = (F.min("_arrived") == F.max("_arrived")).alias("_is_new")
    first_row_aggs = (
        [F.min(nulls_last(*value_columns)).alias("_row")] if value_columns else []
    )
    aggregated = (
        stream.withColumn("_arrived", current_timestamp())
        .groupBy(*key)
        .agg(is_new, *first_row_aggs)
    )
    return aggregated.filter("_is_new").select(
        *key, *(f"_row.{name}" for name in value_columns)
    )


@dataclass(frozen=True)
class StreamTable:
    """A table with one commit per micro-batch.

    With a ``key``, a batch writes only the rows it changes, and readers see the latest row for each key.
    With ``bucket_by``, each commit is split into buckets of about ``bucket_rows``, and lookups read only those they need.

    Both cases use tiered compaction: every ``compact_every`` commits in one tier are merged into one
    commit in the next. Write amplification and the number of commits per read therefore grow only
    logarithmically with the number of batches.
    """

    spark: SparkSession
    root: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    compact_every: int = 16
    bucket_by: str | None = None
    bucket_rows: int = BUCKET_ROWS

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError("merging takes at least two commits")

    def follow(self, stream: DataFrame) -> None:
        """Append all available rows from the stream, or upsert them if the table has a key."""
        catch_up(stream, self.root, self.write)

    def write(self, batch: DataFrame, batch_id: int, **options: str) -> None:
        """Write a batch idempotently. Bucketed tables also count the rows, so their input should be materialized.

        Unbucketed tables pass ``options`` to Spark's Parquet writer.
        """
        if batch_id in self._folder.commits():
            # Already committed just before a crash. The batch must still run so that Spark saves the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        first_batch_id = self._tier_start(batch_id)
        if to_compact := {
            commit_id: folder
            for commit_id, folder in self._live().items()
            if commit_id >= first_batch_id
        }:
            updates = materialize(batch)
            existing = self._current(self._folder.read_some(to_compact, self.schema))
            if self.key:
                existing = null_safe_join(
                    existing, updates.select(*self.key), self.key, "left_anti"
                )
            batch = updates.select(*existing.columns).union(existing)
        with self._folder.adding(batch_id) as folder:
            if self.bucket_by:
                self._bucketed(folder).write(batch, self.bucket_rows, self.partition_by)
            else:
                batch.write.mode("append").options(**options).partitionBy(
                    *self.partition_by
                ).parquet(folder)
            if to_compact:
                files.write_json(
                    self.spark,
                    f"{folder}/{_MERGE_MANIFEST_FILE}",
                    self._held_from(*min(to_compact.items())),
                )

    def rows(self) -> DataFrame:
        return self._current(self._folder.read_some(self._live(), self.schema))

    def rows_matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Semi-join a bucketed table to ``lookup_keys`` on all lookup columns, which must include ``bucket_by``."""
        live_commits = self._live().items()
        candidates = [
            self._bucketed(folder)
            .near(lookup_keys)
            .withColumn(COMMIT_COLUMN, lit(commit_id))
            for commit_id, folder in live_commits
        ]
        if not candidates:
            return self.rows()
        return self._current(
            union_by_name(candidates).join(
                broadcast_if_small(lookup_keys), lookup_keys.columns, "left_semi"
            )
        )

    def rows_of(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self._folder.commits()[batch_id]
        )

    def _live(self) -> dict[int, str]:
        """Return the commits that have not been compacted into a later commit."""
        live_commits, first_covered_id = {}, math.inf
        for commit_id, folder in reversed(self._folder.commits().items()):
            if commit_id < first_covered_id:
                live_commits[commit_id], first_covered_id = folder, self._held_from(
                    commit_id, folder
                )
        return live_commits

    def _held_from(self, commit_id: int, folder: str) -> int:
        first_batch_id = files.read_json(self.spark, f"{folder}/{_MERGE_MANIFEST_FILE}")
        return commit_id if first_batch_id is None else first_batch_id

    def _tier_start(self, batch_id: int) -> int:
        """Return the ID of the earliest batch to compact into this batch's commit."""
        span = 1
        while (self.key or self.bucket_by) and (batch_id + 1) % (
            span * self.compact_every
        ) == 0:
            span *= self.compact_every
        return batch_id + 1 - span

    def _current(self, committed_rows: DataFrame) -> DataFrame:
        latest = (
            last_per_key(committed_rows, self.key, [COMMIT_COLUMN])
            if self.key
            else committed_rows
        )
        return (
            latest.select(StructType.fromDDL(self.schema).names)
            if self.bucket_by
            else latest.drop(COMMIT_COLUMN)
        )

    def _bucketed(self, folder: str) -> BucketedFolder:
        return BucketedFolder(self.spark, folder, self.schema, self.bucket_by)

    @property
    def _folder(self) -> CommitFolder:
        return CommitFolder(self.spark, self.root)
