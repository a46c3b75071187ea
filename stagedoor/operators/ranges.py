"""Range partitioning and deduplication of wide rows with reduced shuffle size.

A shuffle serializes rows individually, which for events takes about 30 times their size in Parquet.
Here each task packs the rows for a target partition into compressed Parquet blobs, and Spark shuffles those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from stagedoor.operators.sizing import get_large_group_threshold

# Uncompressed bytes that a task buffers before serializing them.
_CHUNK_BYTES = 48 * 1024 * 1024
_UNPACK_BATCH_ROWS = 10_000
# Values sampled per range to estimate the bounds. This only affects how balanced the partitions are.
_SAMPLES_PER_RANGE = 100
# Target rows per deduplication task, as a multiple of the large-group threshold.
_GROUPS_PER_TASK = 2


def repartition_by_range_packed(
    df: DataFrame, key: str, tiebreaker: Column, num_partitions: int, row_count: int
) -> DataFrame:
    """Range-partition by ``key``, nulls last, without sorting within partitions.

    When a key value spans several partitions, the integer ``tiebreaker`` distributes its rows among them.
    """
    if num_partitions == 1:
        return df.repartition(1)
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_partitions / max(row_count, 1))
    sample = (
        df.select(key).sample(fraction, seed=1).toArrow()[0].combine_chunks().sort()
    )
    bounds = (
        sample.take(np.arange(1, num_partitions) * len(sample) // num_partitions)
        if len(sample)
        else sample
    )
    keyed = df.select(df[key].alias("_key"), tiebreaker.alias("_tie"), "*")
    packed = keyed.mapInArrow(
        partial(_pack_by_range, bounds), "range int, parcel binary"
    )
    return packed.repartitionById(num_partitions, "range").mapInArrow(
        _unpack, df.schema
    )


def deduplicate_packed(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a materialized table and drop ``group_cols``, which must be derivable from the other columns.

    Each group is shuffled to a single partition, so its distinct rows must fit in one task.
    """
    num_partitions = (
        math.ceil(df.count() / (_GROUPS_PER_TASK * get_large_group_threshold(df))) or 1
    )
    keyed = df.select(
        pmod(xxhash64(*group_cols), lit(num_partitions)).alias("_part"), "*"
    ).drop(*group_cols)
    packed = keyed.mapInArrow(_pack_by_partition_id, "range int, parcel binary")
    return packed.repartitionById(num_partitions, "range").mapInArrow(
        _unpack_distinct, df.drop(*group_cols).schema
    )


def _pack_by_range(
    bounds: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        partition_ids = _assign_ranges(chunk[0], chunk[1].to_numpy(), bounds)
        yield from _serialize_partitions(
            chunk.remove_column(0).remove_column(0), partition_ids
        )


def _pack_by_partition_id(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        yield from _serialize_partitions(chunk.remove_column(0), chunk[0].to_numpy())


def _serialize_partitions(
    table: pa.Table, partition_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sorted_table = table.take(np.argsort(partition_ids, kind="stable"))
    unique_ids, sizes = np.unique(partition_ids, return_counts=True)
    for partition_id, size, end in zip(unique_ids, sizes, sizes.cumsum()):
        buffer = pa.BufferOutputStream()
        pq.write_table(
            sorted_table.slice(end - size, size),
            buffer,
            compression="zstd",
            write_statistics=False,
        )
        yield pa.record_batch(
            {
                "range": pa.array([partition_id], pa.int32()),
                "parcel": [buffer.getvalue().to_pybytes()],
            }
        )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for blob in (blob for batch in batches for blob in batch["parcel"]):
        yield from pq.ParquetFile(pa.BufferReader(blob.as_buffer())).iter_batches(
            _UNPACK_BATCH_ROWS, use_threads=False
        )


def _unpack_distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    deduplicated = []
    for chunk in _iter_chunks(_unpack(batches)):
        combined = pa.concat_tables([*deduplicated, chunk])
        deduplicated = [
            combined.group_by(combined.column_names, use_threads=False).aggregate([])
        ]
    for table in deduplicated:
        yield from table.to_batches(_UNPACK_BATCH_ROWS)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_ranges(
    keys: pa.ChunkedArray, tiebreakers: np.ndarray, bounds: pa.Array
) -> np.ndarray:
    """Return each key's range id. A key equal to one or more bounds may go to any range adjacent to them."""
    valid_keys, valid_bounds = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (keys, bounds)
    )
    first = np.full(len(keys), len(valid_bounds))
    last = np.full(len(keys), len(bounds))
    not_null = keys.is_valid().to_numpy()
    first[not_null], last[not_null] = (
        np.searchsorted(valid_bounds, valid_keys, side) for side in ("left", "right")
    )
    return first + tiebreakers % (last - first + 1)
