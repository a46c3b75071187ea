"""Partitioning of documents into size-bounded blocks that can send and receive messages.

An operator that needs corpus-wide statistics for billions of small keys pre-aggregates them within
each block, so even a hot key found in a third of all documents is shuffled only once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from stagedoor.llm.arrays import to_spark_array
from stagedoor.llm.corpus import column
from stagedoor.storage.scratch import create_scratch_folder

BLOCK_BYTES = 6 << 20
# Per-row memory overhead, excluding the text.
_ROW_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate result to Parquet and have Spark clean up its upstream shuffle files."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "phase")
    original_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder, mode="append", compression="zstd")
    finally:
        if original_conf != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_conf)
    return spark.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into blocks. Every pass sees a block's rows in the same order: by id, nulls last.

    All passes within a query reuse the same shuffle of the documents.
    """

    rows: DataFrame
    count: int
    # Maps each input column to an internal alias to avoid collisions with the working columns.
    names: Mapping[str, str]

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES, text: str = "text"
    ) -> DocumentBlocks:
        """Partition into blocks of about ``block_bytes`` of the given text column, which tasks see as ``text``."""
        aliases = {name: f"_{i}" for i, name in enumerate(docs.columns)} | {
            "doc_id": "doc_id",
            text: "text",
        }
        df = docs.toDF(*aliases.values())
        row_hash = xxhash64("doc_id", "text")
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_BYTES
        hash_stats = df.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("bytes"), F.count("*").alias("copies")
        )
        total_bytes, max_dup_bytes = hash_stats.selectExpr(
            "sum(bytes)", "max(bytes) FILTER (WHERE copies > 1)"
        ).first()

        n_blocks = max(
            -(-(total_bytes or 0) // block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        if (max_dup_bytes or 0) <= block_bytes:
            return cls(
                df.withColumn("block", pmod(row_hash, lit(n_blocks))), n_blocks, aliases
            )
        # Rows with the same id and text can only be spread by position, which is nondeterministic until materialized.
        position_hash = xxhash64(monotonically_increasing_id())
        return cls(
            materialize(df.withColumn("block", pmod(position_hash, lit(n_blocks)))),
            n_blocks,
            aliases,
        )

    def waves(self, n_waves: int) -> list[DocumentBlocks]:
        """Split the blocks into ``n_waves`` even batches, so a pass need not keep all its messages on disk at once."""
        return [
            replace(self, rows=self.rows.filter(col("block") % n_waves == wave))
            for wave in range(n_waves)
        ]

    def send(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block's id and rows."""
        return self._groups().applyInArrow(
            lambda key, rows: func(key[0].as_py(), _sort_documents(rows)), schema
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup blocks with ``messages`` by ``recipient``; apply ``func`` to each block's id, rows and messages."""
        cogrouped = self._groups().cogroup(messages.groupBy("recipient"))
        return cogrouped.applyInArrow(
            lambda key, rows, msgs: func(key[0].as_py(), _sort_documents(rows), msgs),
            schema,
        )

    def annotate(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], Mapping[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Return the documents with the columns that ``func`` computes from each block's rows and messages."""

        def append_columns(_: int, rows: pa.Table, msgs: pa.Table) -> pa.Table:
            for name, values in func(rows, msgs).items():
                rows = rows.append_column(name, to_spark_array(values))
            return rows

        added = StructType.fromDDL(schema)
        results = self.receive(
            messages, append_columns, StructType(self.rows.schema.fields + added.fields)
        )
        input_cols = (
            column(alias).alias(name)
            for name, alias in self.names.items()
            if name.lower() not in added.names
        )
        return results.select(*input_cols, *added.names)

    def _groups(self):
        # Re-alias the columns to avoid an ambiguous self-join when one pass is joined with another's output.
        return self.rows.toDF(*self.rows.columns).groupBy("block")


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
