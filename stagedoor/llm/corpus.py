"""Corpus table schemas and column expressions shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from stagedoor.functions import quoted

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Only ASCII whitespace separates words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def split_words(text: Column | str) -> Column:
    """Split text into words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(quoted(name))


def row_key(*content_cols: Column | str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, so it also works with duplicate or null ids."""
    return struct(col("doc_id"), xxhash64(*content_cols).alias("content"))


def left_join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` on its ``key`` column, replacing columns of the same name. Unmatched rows get nulls."""
    result_cols = [name for name in results.columns if name != "key"]
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in result_cols
    ]
    keyed_rows = df.select(
        join_key.alias("key"), struct(*passthrough_cols).alias("row")
    )
    return keyed_rows.join(results, "key", "left").select("row.*", *result_cols)
