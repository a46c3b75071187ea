"""Writers that cap file size in bytes. Spark's built-in writers can only cap the row count.

Each task writes its rows in order and rolls over to a new file when the bytes written reach the
target. Chunks passed to the encoder are small enough to fit uncompressed, so the cap holds for any
compression ratio and each row is written only once.
"""

from __future__ import annotations

import csv
import io
import math
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_csv,
    to_json,
)

from stagedoor.functions.json_text import LOSSLESS_JSON_OPTIONS
from stagedoor.operators.ordering import with_exclusive_cumsum
from stagedoor.storage import files
from stagedoor.storage.scratch import materialize
from stagedoor.storage.task_files import resolve_uri, tasks_can_open

MIB = 1024 * 1024
TARGET_FILE_MIB = 50

FORMAT_OPTIONS = {
    "json": LOSSLESS_JSON_OPTIONS,
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Maximum uncompressed bytes that a task buffers for one row group or one write.
_CHUNK_BYTES = 32 * MIB
# A compressed file is not splittable, so limit its uncompressed size.
_ZSTD_TEXT_BYTES = 256 * MIB
# Fraction of the target at which a file is full, and fraction of the headroom below the cap that one write may use.
_FULL, _RISKED = 0.9, 0.8
# Approximate Parquet footer overhead per column per row group.
_FOOTER_BYTES = 200
# Parquet footer metadata key from which Spark reads the exact column types.
_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def write_capped(
    rows: DataFrame,
    folder: str,
    file_format: str = "parquet",
    target_mib: float = TARGET_FILE_MIB,
    codec: str = "snappy",
) -> list[files.FileEntry]:
    """Write size-capped files to a new folder from ``files.create_unique_folder``. File names sort in row order.

    Each file holds a contiguous range of rows and is at most twice the target size, unless a single
    row exceeds that. Empty input produces one empty file that preserves the columns. Parquet is
    compressed with ``codec`` unless the session config specifies one.
    """
    spark = rows.sparkSession
    target = target_mib * MIB
    uri = files.to_uri(spark, folder)
    if file_format not in ("parquet", *FORMAT_OPTIONS) or not tasks_can_open(uri):
        _write_with_spark(
            _partition_by_uncompressed_size(rows, target), folder, file_format
        )
        return files.list_children(spark, folder)

    encoded_df, fill = _prepare_encoding(rows, file_format, codec)
    if written_files := _write_with_pyarrow(
        encoded_df, folder, file_format, fill, target
    ):
        return written_files
    _write_with_spark(rows.limit(0), folder, file_format)
    return files.list_children(spark, folder)


def write_zstd_lines(rows: DataFrame, text: str, folder: str) -> list[files.FileEntry]:
    """Write a JSON string column as zstd-compressed JSON Lines.

    The folder must be newly created by ``files.create_unique_folder`` and accessible from tasks.
    """
    lines_df = rows.select(coalesce(text, lit("")).cast("binary").alias("line"))
    return _write_with_pyarrow(
        lines_df, folder, "json.zst", partial(_write_text_file, b""), _ZSTD_TEXT_BYTES
    )


class _RowBuffer:
    """FIFO buffer that returns a partition's rows in size-limited chunks."""

    def __init__(self, batches: Iterator[pa.RecordBatch]) -> None:
        self._batches = filter(len, batches)
        self._held = []

    def __bool__(self) -> bool:
        self._hold(1)
        return bool(self._held)

    def take(self, limit: float, at_least: int) -> pa.Table | None:
        """Pop the rows that fit in ``limit`` uncompressed bytes, or return None if no rows are taken.

        The minimum row count ``at_least`` takes precedence over the limit.
        """
        self._hold(limit)
        output_batches = []
        while self._held:
            batch = self._held.pop(0)
            if batch.nbytes > limit:
                num_rows = bisect_right(
                    range(1, len(batch)), limit, key=lambda rows: batch[:rows].nbytes
                )
                num_rows = max(num_rows, 0 if output_batches else at_least)
                self._held[:0] = filter(len, [batch[num_rows:]])
                output_batches += filter(len, [batch[:num_rows]])
                break
            output_batches.append(batch)
            limit -= batch.nbytes
        return pa.Table.from_batches(output_batches) if output_batches else None

    def _hold(self, size: float) -> None:
        size = max(size, 1) - sum(batch.nbytes for batch in self._held)
        while size > 0 and (batch := next(self._batches, None)) is not None:
            self._held.append(batch)
            size -= batch.nbytes


# Writes buffered rows to an open file until it reaches approximately the target size.
_FileWriter = Callable[[pa.NativeFile, _RowBuffer, float], None]


def _prepare_encoding(
    rows: DataFrame, file_format: str, codec: str
) -> tuple[DataFrame, _FileWriter]:
    """Return the input DataFrame and file writer for the write tasks. Spark serializes the text formats."""
    if file_format == "parquet":
        codec = rows.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", codec
        ).lower()
        codec = codec.replace("uncompressed", "none").removesuffix("_raw")
        positional_df = rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
        return positional_df, partial(
            _write_parquet_file, rows.columns, rows.schema.json(), codec
        )
    header = io.StringIO()
    if file_format == "csv":
        csv.writer(header, lineterminator="\n").writerow(rows.columns)
    return rows.select(
        _serialize_row(file_format).cast("binary").alias("line")
    ), partial(_write_text_file, header.getvalue().encode())


def _serialize_row(file_format: str) -> Column:
    return {"json": to_json, "csv": to_csv}[file_format](
        struct("*"), FORMAT_OPTIONS[file_format]
    )


def _write_with_pyarrow(
    encoded_df: DataFrame, folder: str, suffix: str, fill: _FileWriter, target: float
) -> list[files.FileEntry]:
    spark = encoded_df.sparkSession
    write_partition = partial(
        _write_partition, files.to_uri(spark, folder), suffix, fill, target
    )
    written_names = {
        row.name
        for row in encoded_df.mapInArrow(write_partition, "name string").collect()
    }
    listed_files = files.list_children(spark, folder)
    # File names are unique per task attempt, so any other files are orphans from failed attempts.
    for orphan in (file for file in listed_files if file.name not in written_names):
        files.delete_if_owned(spark, f"{folder}/{orphan.name}")
    return [file for file in listed_files if file.name in written_names]


def _write_partition(
    uri: str,
    suffix: str,
    fill: _FileWriter,
    target: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (filesystem, folder), backlog, file_counter, attempt_id = (
        resolve_uri(uri),
        _RowBuffer(batches),
        count(),
        uuid.uuid4().hex,
    )
    while backlog:
        name = f"part-{TaskContext.get().partitionId():07d}-{next(file_counter):05d}-{attempt_id}.{suffix}"
        with filesystem.open_output_stream(f"{folder}/{name}") as file:
            fill(file, backlog, target)
        yield pa.record_batch({"name": [name]})


def _write_parquet_file(
    names: list[str],
    spark_schema: str,
    codec: str,
    file: pa.NativeFile,
    backlog: _RowBuffer,
    target: float,
) -> None:
    row_group = backlog.take(min(target, _CHUNK_BYTES), at_least=1)
    uncompressed_bytes = 0
    footer_bytes = len(spark_schema)
    schema = row_group.rename_columns(names).schema
    with pq.ParquetWriter(
        file, schema, compression=codec, store_schema=False
    ) as writer:
        writer.add_key_value_metadata({_SCHEMA_KEY: spark_schema})
        while row_group is not None:
            writer.write_table(
                row_group.rename_columns(names), row_group_size=len(row_group)
            )
            uncompressed_bytes, footer_bytes = (
                uncompressed_bytes + row_group.nbytes,
                footer_bytes + _FOOTER_BYTES * _count_leaf_columns(pa.struct(schema)),
            )
            file_size = file.tell() + footer_bytes
            estimated_capacity = (target - file_size) * uncompressed_bytes / file_size
            chunk_limit = min(
                estimated_capacity, _RISKED * (2 * target - file_size), _CHUNK_BYTES
            )
            row_group = (
                backlog.take(chunk_limit, at_least=0)
                if file_size < _FULL * target
                else None
            )


def _count_leaf_columns(data_type: pa.DataType) -> int:
    return (
        sum(
            _count_leaf_columns(data_type.field(i).type)
            for i in range(data_type.num_fields)
        )
        or 1
    )


def _write_text_file(
    header: bytes, file: pa.NativeFile, backlog: _RowBuffer, target: float
) -> None:
    file.write(header)
    while lines := backlog.take(
        min(target - file.tell(), _CHUNK_BYTES),
        at_least=int(file.tell() == len(header)),
    ):
        for chunk in lines["line"].chunks:
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(chunk)], chunk),
                pa.scalar(b"\n", chunk.type),
            )
            file.writelines([joined[0].as_buffer(), b"\n"])


def _partition_by_uncompressed_size(rows: DataFrame, target: float) -> DataFrame:
    """Create one partition per output file, for formats and file systems that only Spark's writers support.

    The compression ratio is unknown up front, so row sizes are estimated as JSON and files may be well below target.
    """
    row_bytes = octet_length(_serialize_row("json")) + 1
    row_id = monotonically_increasing_id()
    sized_df = materialize(
        rows.select(
            struct("*").alias("row"), row_bytes.alias("bytes"), row_id.alias("place")
        )
    )
    num_partitions = math.ceil((sized_df.agg(F.sum("bytes")).first()[0] or 1) / target)
    offsets_df = with_exclusive_cumsum(
        sized_df, "before", "bytes", [], ["place"], large=True
    )
    partitioned_df = offsets_df.repartitionById(
        num_partitions, floor(col("before") / target).cast("int")
    )
    return partitioned_df.sortWithinPartitions("place").select("row.*")


def _write_with_spark(rows: DataFrame, folder: str, file_format: str) -> None:
    rows.write.format(file_format).mode("append").options(
        **FORMAT_OPTIONS.get(file_format, {})
    ).save(folder)
