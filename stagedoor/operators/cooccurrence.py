"""Count item co-occurrences in baskets using a sparse matrix product within each partition.

Pairs within a basket are never exploded into rows. Each task emits one partial count per item pair
for a whole block of baskets, and only those counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stagedoor.operators.sizing import repartition_for_fanout

ITEMS_PER_CHUNK = 2_000

_ENTRIES_PER_BLOCK = 2_000_000
_COUNTS_PER_BATCH = 100_000


def count_cooccurrences(baskets: DataFrame, items_col: str) -> DataFrame:
    """Return the exact number of ``shared`` baskets for each (``item``, ``other``) pair, in both directions.

    ``items_col`` is an array column without nulls or duplicates. For unbounded baskets, use ``count_entry_cooccurrences``.
    """
    return _count_tile_pairs(_build_unsplit_tiles(baskets, items_col))


def count_entry_cooccurrences(
    entries: DataFrame, chunk_size: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Count co-occurrences from distinct, non-null (basket, item) rows. Baskets may be of any size."""
    return _count_tile_pairs(build_basket_tiles(entries, chunk_size))


def build_basket_tiles(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Build tiles of ``items`` and ``others`` arrays that cover each ordered item pair in a basket exactly once.

    Large baskets are split into chunks of about ``chunk_size`` items before being collected into arrays,
    and the chunk pairs are distributed across all tasks.
    """
    entries = entries.toDF("basket", "item")
    chunk_counts = entries.groupBy("basket").agg(
        ceil(count("*") / chunk_size).alias("pieces")
    )
    large_baskets = chunk_counts.filter("pieces > 1")
    items_agg = collect_list("item").alias("items")
    unsplit_tiles = _build_unsplit_tiles(
        entries.join(large_baskets, "basket", "left_anti")
        .groupBy("basket")
        .agg(items_agg),
        "items",
    )

    chunk_id = pmod(xxhash64("item"), col("pieces")).alias("piece")
    chunks = (
        entries.join(large_baskets, "basket")
        .groupBy("basket", "pieces", chunk_id)
        .agg(items_agg)
    )
    replicated = chunks.select(
        "basket", "items", explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
    )
    chunk_pairs = replicated.join(
        chunks.selectExpr("basket", "piece", "items AS others"), ["basket", "piece"]
    )
    return unsplit_tiles.union(
        repartition_for_fanout(chunk_pairs.select("items", "others"))
    )


def _build_unsplit_tiles(baskets: DataFrame, items_col: str) -> DataFrame:
    return (
        baskets.filter(array_size(items_col) > 1)
        .select(items_col, items_col)
        .toDF("items", "others")
    )


def _count_tile_pairs(tiles: DataFrame) -> DataFrame:
    item_type = tiles.schema["items"].dataType.elementType.simpleString()
    partial_counts = tiles.mapInArrow(
        _count_by_block, f"item {item_type}, other {item_type}, shared bigint"
    )
    return (
        partial_counts.filter("item != other")
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )


def _count_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, entry_count = [], 0
    for batch in batches:
        block.append(batch)
        entry_count += len(batch["others"].values)
        if entry_count >= _ENTRIES_PER_BLOCK:
            yield from _count_block(pa.concat_batches(block))
            block, entry_count = [], 0
    if entry_count:
        yield from _count_block(pa.concat_batches(block))


def _count_block(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Compute the matrix product row by row, counting the ``others`` in all tiles that contain each item."""
    items, others = (
        tiles[name].flatten().dictionary_encode() for name in ("items", "others")
    )
    item_codes = items.indices.to_numpy()
    other_codes = others.indices.to_numpy()
    sizes = tiles["others"].value_lengths().to_numpy().astype(np.int64)
    end_offsets = np.cumsum(sizes)
    entry_tile_ids = np.repeat(
        np.arange(len(sizes)), tiles["items"].value_lengths().to_numpy()
    )
    tiles_by_item = np.split(
        entry_tile_ids[np.argsort(item_codes, kind="stable")],
        np.cumsum(np.bincount(item_codes))[:-1],
    )

    buffer, buffered_count = [], 0
    for item_code, tile_ids in enumerate(tiles_by_item):
        entry_indices = np.repeat(
            end_offsets[tile_ids] - np.cumsum(sizes[tile_ids]), sizes[tile_ids]
        ) + np.arange(sizes[tile_ids].sum())
        neighbours, neighbour_counts = np.unique(
            other_codes[entry_indices], return_counts=True
        )
        buffer.append(
            (np.full(len(neighbours), item_code), neighbours, neighbour_counts)
        )
        buffered_count += len(neighbours)
        if buffered_count >= _COUNTS_PER_BATCH or item_code == len(tiles_by_item) - 1:
            left, right, counts = map(np.concatenate, zip(*buffer))
            pairs = {
                "item": items.dictionary.take(left),
                "other": others.dictionary.take(right),
            }
            yield pa.record_batch(pairs | {"shared": counts})
            buffer, buffered_count = [], 0
