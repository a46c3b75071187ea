"""A Parquet folder hash-bucketed on one column, so that lookup cost does not grow with table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from stagedoor.storage import files

BUCKET_ROWS = 250_000

_BUCKET_COLUMN = "bucket"
_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketedFolder:
    """A table hash-bucketed on the ``by`` column. The bucket count grows with the data, rather than the bucket size."""

    spark: SparkSession
    path: str
    schema: str
    by: str

    def write(
        self,
        rows: DataFrame,
        bucket_rows: int = BUCKET_ROWS,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``rows`` to the empty folder. Triggers a count first; skewed buckets are split across tasks."""
        num_buckets = max(1, -(-rows.count() // bucket_rows))
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.mode("append").partitionBy(
            _BUCKET_COLUMN, *partition_by
        ).parquet(self.path)
        files.write_json(
            self.spark, f"{self.path}/{_LAYOUT_FILE}", {"buckets": num_buckets}
        )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets that the keys in ``keys_df`` hash to. No other bucket is listed or opened."""
        num_buckets = files.read_json(self.spark, f"{self.path}/{_LAYOUT_FILE}")[
            "buckets"
        ]
        bucket_ids = (
            keys_df.select(self._bucket(num_buckets)).distinct().collect()
            if num_buckets > 1
            else [(0,)]
        )
        folders = (
            f"{self.path}/{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids
        )
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        return self.spark.read.load(
            existing_folders, "parquet", self.schema, basePath=self.path
        ).drop(_BUCKET_COLUMN)

    def _bucket(self, num_buckets: int) -> Column:
        # Hash the key as a string so that the lookup type does not have to match the stored type.
        return pmod(xxhash64(col(self.by).cast("string")), lit(num_buckets))
