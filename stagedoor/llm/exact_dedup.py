"""Exact deduplication of whitespace-normalized texts, using cuckoo filter indexes (see ``cuckoo``).

Each task first deduplicates its own documents in a size-bounded index, evicting the least recently
seen text when the index is full. This limits skew: even a text shared by a third of all documents
is emitted only once per task. Emitted candidates are shuffled to shard indexes by digest, and the
results are joined back on ``ticket``, a join key that is unique across tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections import OrderedDict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from stagedoor.llm.blocks import materialize
from stagedoor.llm.corpus import column
from stagedoor.llm.cuckoo import CuckooFilter, TextEntry, TextEntrySet
from stagedoor.llm.texts import SPACE, ByteBatch, is_space, iter_text_slices
from stagedoor.operators.combine import create_small_dataframe, union_by_name
from stagedoor.operators.sizing import get_shuffle_partitions, repartition_if_small
from stagedoor.storage import files
from stagedoor.storage.commits import CommitFolder

# Approximate limit on the content that one index holds in memory.
MAX_BUFFER_BYTES = 16 << 20

# Memory overhead per index entry, excluding its content.
_TEXT_BYTES = 512
_BATCH_BYTES = 2 << 20
_SHARDS_PER_TASK = 4
_TEXT_FIELDS = [field.name for field in fields(TextEntry)]

# All intermediate rows share one schema, tagged by kind. A shard reads the first three kinds in this order.
_FILTER, _STORED, _ARRIVAL, _MEMBER, _VERDICT = range(5)
_ROW_SCHEMA = pa.schema(
    {"kind": pa.int32(), "digest": pa.binary(), "content": pa.binary()}
    | dict.fromkeys(
        ["shard", "ticket", "keep_id", "keep_serial", "copies", "size"], pa.int64()
    )
)


def find_exact_duplicates(
    docs: DataFrame, live_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
    as empty. Exactly one row per group is kept, even with duplicate ids: one with the smallest id,
    nulls last. Texts of any length are compared in full, so each must fit in one task. Other
    columns are ignored, and empty input returns no rows.
    """
    return _group_duplicates(docs, ["doc_id"], live_bytes).select(
        "row.*", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, live_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return (
        _group_duplicates(docs, docs.columns, live_bytes).where("kept").select("row.*")
    )


@dataclass(frozen=True)
class TextIndex:
    """A deduplication index persisted in a directory, with atomic incremental inserts and deletes.

    Each update rewrites the filters and keys, but shuffles stored content only for filter hits.
    ``shards`` is fixed by the first update; use about one shard per 100,000 indexed texts.
    """

    spark: SparkSession
    root: str
    shards: int = 1024

    def insert(self, docs: DataFrame) -> DataFrame:
        """Add documents and return their ``find_exact_duplicates`` results, evaluated against the whole index."""
        local_results = _deduplicate_locally(docs, ["doc_id"], MAX_BUFFER_BYTES)
        results = _join_dedup_results(
            local_results, self._change(local_results, delete=False)
        )
        return results.select("row.*", "keep_id", "group_size", "kept", "text_sha256")

    def delete(self, docs: DataFrame) -> None:
        """Remove these documents' texts, including all copies, so that they count as new if reinserted."""
        self._change(
            _deduplicate_locally(docs, ["doc_id"], MAX_BUFFER_BYTES), delete=True
        )

    def live(self) -> DataFrame:
        """Return the ``text_sha256``, ``keep_id`` and ``group_size`` of every text currently in the index."""
        stored = _filter_by_kind(self._state(), _STORED)
        return stored.selectExpr(
            "lower(hex(digest)) AS text_sha256", "keep_id", "copies AS group_size"
        )

    def _change(self, local_results: DataFrame, delete: bool) -> DataFrame:
        commit_folder = CommitFolder(self.spark, self.root)
        state = self._state()
        commit_paths = list(commit_folder.commits().values())
        shards = (
            files.read_json(self.spark, f"{commit_paths[0]}/_shards.json")
            if commit_paths
            else self.shards
        )
        arrivals = _shard_candidates(local_results, shards)
        filters = _filter_by_kind(state, _FILTER)
        keys = _filter_by_kind(state, _STORED)

        probes = (
            arrivals.select("shard", "digest")
            .groupBy("shard")
            .cogroup(filters.groupBy("shard"))
        )
        hits = materialize(probes.applyInArrow(_probe_filters, "digest binary"))
        # A text's content is stored only in the commit that first inserted it.
        history = (
            self.spark.read.schema(state.schema).parquet(*commit_paths)
            if commit_paths
            else state
        )
        contents = (
            _filter_by_kind(history, _STORED)
            .where("content IS NOT NULL")
            .join(hits, "digest", "left_semi")
        )
        stored = keys.drop("content").join(
            contents.select("digest", "content").distinct(), "digest", "left"
        )

        # Break ties between equal ids in favor of the row that is already stored.
        rows = union_by_name(
            [
                filters,
                stored.withColumn("keep_serial", lit(-1).cast("bigint")),
                arrivals,
            ]
        )
        with commit_folder.adding() as output_dir:
            _process_shards(rows, shards, delete, save=True).write.parquet(
                output_dir, mode="append", compression="zstd"
            )
            files.write_json(self.spark, f"{output_dir}/_shards.json", shards)
        return self._state()

    def _state(self) -> DataFrame:
        latest_path = CommitFolder(self.spark, self.root).latest()
        schema = from_arrow_schema(_ROW_SCHEMA)
        return (
            self.spark.read.schema(schema).parquet(latest_path)
            if latest_path
            else create_small_dataframe(self.spark, [], schema.toDDL())
        )


def normalize_whitespace(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, with every run of ASCII whitespace collapsed to one space."""
    raw = ByteBatch.of(texts)
    is_whitespace = is_space(raw.data)
    follows_whitespace = np.append(False, is_whitespace)
    follows_whitespace[raw.offsets] = False
    is_redundant = is_whitespace & follows_whitespace[:-1]
    data = np.where(is_whitespace, np.uint8(SPACE), raw.data)[~is_redundant].tobytes()
    offsets = raw.offsets - np.searchsorted(np.flatnonzero(is_redundant), raw.offsets)
    return [data[start:end] for start, end in pairwise(offsets.tolist())]


def digest_of(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def _group_duplicates(
    docs: DataFrame, passthrough_cols: list[str], live_bytes: int
) -> DataFrame:
    local_results = _deduplicate_locally(docs, passthrough_cols, live_bytes)
    total_bytes = local_results.agg(F.sum("size")).first()[0] or 0
    shards = max(
        math.ceil(total_bytes / live_bytes), get_shuffle_partitions(local_results)
    )
    return _join_dedup_results(
        local_results,
        materialize(_process_shards(_shard_candidates(local_results, shards), shards)),
    )


def _filter_by_kind(rows: DataFrame, kind: int) -> DataFrame:
    return rows.where(col("kind") == kind)


def _deduplicate_locally(
    docs: DataFrame, passthrough_cols: list[str], live_bytes: int
) -> DataFrame:
    """Deduplicate within each partition, emitting a ``_MEMBER`` row per document and an ``_ARRIVAL`` row per candidate.

    The result is materialized so that the ``ticket`` join keys stay stable.
    """
    row = struct(*map(column, passthrough_cols)).alias("row")
    input_rows = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), "text", row)
    )
    schema = from_arrow_schema(_ROW_SCHEMA).add(
        "row", input_rows.schema["row"].dataType
    )
    numbered = input_rows.withColumn("serial", monotonically_increasing_id())
    return materialize(
        numbered.mapInArrow(
            partial(_deduplicate_partition, to_arrow_schema(schema), live_bytes), schema
        )
    )


def _deduplicate_partition(
    schema: pa.Schema, live_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index, join_keys, buffered_bytes = TextEntrySet(), OrderedDict(), 0

    def evict_entries(target_bytes: int) -> Iterator[dict]:
        nonlocal buffered_bytes
        while buffered_bytes > target_bytes:
            entry, join_key = join_keys.popitem(last=False)
            index.delete(entry)
            buffered_bytes -= len(entry.content) + _TEXT_BYTES
            yield vars(entry) | {
                "kind": _ARRIVAL,
                "ticket": join_key,
                "size": len(entry.content) + _TEXT_BYTES,
            }

    for docs in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        members = []
        for doc_id, serial, content in zip(
            docs["doc_id"].tolist(),
            docs["serial"].tolist(),
            normalize_whitespace(docs["text"]),
        ):
            entry = index.insert(
                TextEntry(digest_of(content), content, doc_id, serial, 1)
            )
            if join_keys.setdefault(entry, serial) == serial:
                buffered_bytes += len(content) + _TEXT_BYTES
            join_keys.move_to_end(entry)
            members.append(
                {"kind": _MEMBER, "ticket": join_keys[entry], "keep_serial": serial}
            )
        yield pa.record_batch(
            [*pa.RecordBatch.from_pylist(members, _ROW_SCHEMA).columns, docs["row"]],
            schema=schema,
        )
        yield from _batches(evict_entries(target_bytes=live_bytes), schema)
    yield from _batches(evict_entries(target_bytes=0), schema)


def _shard_candidates(local_results: DataFrame, shards: int) -> DataFrame:
    return (
        _filter_by_kind(local_results, _ARRIVAL)
        .drop("row")
        .withColumn("shard", pmod(xxhash64("digest"), lit(shards)))
    )


def _probe_filters(arrivals: pa.Table, filters: pa.Table) -> pa.Table:
    shard_filter = CuckooFilter(filters["content"][0].as_py()) if len(filters) else ()
    hits = {
        digest for digest in arrivals["digest"].to_pylist() if digest in shard_filter
    }
    return pa.table({"digest": pa.array(hits, pa.binary())})


def _process_shards(
    rows: DataFrame, shards: int, delete: bool = False, save: bool = False
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["content"])
        )
        for shard, shard_rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            key=itemgetter("shard"),
        ):
            yield from _batches(
                (
                    row | {"shard": shard}
                    for row in _process_shard(shard_rows, delete, save)
                ),
                _ROW_SCHEMA,
            )

    num_partitions = max(
        get_shuffle_partitions(rows), 1 if save else shards // _SHARDS_PER_TASK
    )
    partitioned = rows.repartitionById(
        num_partitions, col("shard").cast("int")
    ).sortWithinPartitions("shard", "kind")
    return partitioned.mapInArrow(process_partition, from_arrow_schema(_ROW_SCHEMA))


def _process_shard(rows: Iterable[dict], delete: bool, save: bool) -> Iterator[dict]:
    """Yield a result row per inserted candidate. If ``save`` is set, also yield the filter, keys and new content."""
    index, stored_entries, results = TextEntrySet(), set(), []
    for row in rows:
        entry = TextEntry(*(row[name] for name in _TEXT_FIELDS))
        if row["kind"] == _FILTER:
            index = TextEntrySet(row["content"])
        elif row["kind"] == _STORED:
            index.restore(entry)
            stored_entries.add(entry)
        elif delete:
            index.delete(entry)
        else:
            results.append((row["ticket"], index.insert(entry)))
    yield from (
        vars(entry) | {"kind": _VERDICT, "ticket": join_key, "content": None}
        for join_key, entry in results
    )
    if save:
        yield {"kind": _FILTER, "content": bytes(index.filter)}
        yield from (
            vars(entry)
            | {"kind": _STORED}
            | ({"content": None} if entry in stored_entries else {})
            for entry in index
        )


def _join_dedup_results(
    local_results: DataFrame, shard_results: DataFrame
) -> DataFrame:
    members = _filter_by_kind(local_results, _MEMBER).selectExpr(
        "ticket", "keep_serial AS serial", "row"
    )
    return members.join(_filter_by_kind(shard_results, _VERDICT), "ticket").selectExpr(
        "row",
        "keep_id",
        "copies AS group_size",
        "serial = keep_serial AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["content"] or b"") + _TEXT_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
