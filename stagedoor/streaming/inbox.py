"""Streaming file sources: inbox folders that receive a table's new rows as Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from stagedoor.session import run_in_parallel
from stagedoor.sources.feeds import FEEDS
from stagedoor.sources.tables import SCHEMAS
from stagedoor.storage import files
from stagedoor.storage.scratch import create_scratch_folder


def read_inbox(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the folder recursively as a stream with the table's schema, converting feeds to their typed form."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    stream = reader.schema(SCHEMAS[table]).parquet(folder)
    return FEEDS[table].typed(stream) if table in FEEDS else stream


def replay(
    tables: Mapping[str, DataFrame], job: Callable[..., None], num_chunks: int = 3
) -> None:
    """Replay stored tables through a streaming job in chunks, running the job once per chunk.

    ``job`` receives one stream per table. Rows are assigned to chunks round-robin, regardless of date,
    so they arrive out of order as they do in production.
    """
    spark = next(iter(tables.values())).sparkSession
    work_dir = create_scratch_folder(spark, "replay")

    def stage_table(name: str) -> str:
        chunked = tables[name].withColumn(
            "drop", monotonically_increasing_id() % num_chunks
        )
        chunked.write.partitionBy("drop").parquet(f"{work_dir}/{name}")
        return files.create_unique_folder(spark, work_dir, f"inbox-{name}")

    inboxes = dict(zip(tables, run_in_parallel(spark, stage_table, tables)))
    for chunk_id in range(num_chunks):
        for name, inbox in inboxes.items():
            if files.exists(spark, staged_dir := f"{work_dir}/{name}/drop={chunk_id}"):
                files.move(spark, staged_dir, f"{inbox}/{chunk_id}")
        job(*(read_inbox(spark, inbox, name) for name, inbox in inboxes.items()))
