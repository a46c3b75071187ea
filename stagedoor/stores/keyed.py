"""A table with one row per key that is fully rewritten on each merge."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from stagedoor.storage.commits import CommitFolder

DELETE = "delete"


@dataclass(frozen=True)
class KeyedStore:
    """A versioned table that records each key's merge result in ``action``. A failed write keeps the old version."""

    spark: SparkSession
    root: str

    def load(self, df: DataFrame) -> None:
        """Initialize the store with the rows of ``df``."""
        self.publish(df.withColumn("action", lit("loaded")))

    def publish(self, snapshot_df: DataFrame) -> DataFrame:
        """Commit the next version and read it back. ``snapshot_df`` must contain every key with its ``action``.

        DataFrames that read the previous version should not be used afterwards.
        """
        self._table.replace(snapshot_df)
        return self._table.read_latest()

    def rows(self) -> DataFrame:
        return self._table.read_latest().filter(col("action") != DELETE).drop("action")

    @property
    def _table(self) -> CommitFolder:
        return CommitFolder(self.spark, self.root)


def join_old_and_new(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Full outer join on ``key``, nesting each side's other columns in ``old`` and ``new`` structs (null if absent)."""

    def nest_value_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            key,
            struct(*(column for column in df.columns if column != key)).alias(alias),
        )

    return nest_value_columns(stored_df, "old").join(
        nest_value_columns(incoming_df, "new"), key, "full"
    )


def upsert_action(merged: Column) -> Column:
    """Classify a row as 'inserted', 'updated' or 'unchanged' by comparing the ``merged`` struct with ``old``."""
    old = col("old")
    return (
        when(old.isNull(), "inserted")
        .when(merged == old, "unchanged")
        .otherwise("updated")
    )
