"""Byte-level substring deduplication with suffix arrays (based on Lee et al., ACL 2022).

A corpus-wide suffix array would not fit in one task, so pieces of text are grouped by key and each key
is indexed separately (see ``suffix_search``). Keys only decide which pieces share an array: every removed
byte comes from a suffix array match. A *window* is a substring of the minimum length. There are two passes:

1. Texts are split into *chunks* with little overlap and grouped by prefix. This finds most of a long
   duplicate by sorting it roughly once, at eight bytes per symbol, but may miss any given window.
2. Unresolved windows are shuffled as ``stretches``, which overlap much more but miss nothing.
   A window's first occurrence is never marked as a duplicate, so it is always included in this pass.

In both passes, each block deduplicates locally first, so it shuffles heavily repeated text only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagedoor.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    merge_spans,
    mix64,
    numbers,
    concat_ranges,
    whole,
)
from stagedoor.llm.blocks import BLOCK_BYTES, DocumentBlocks, materialize
from stagedoor.llm.parcels import (
    TEXT_FIELDS,
    apply_per_recipient,
    pack,
    pack_texts,
    message_schema,
    senders,
    unpack,
    unpack_texts,
)
from stagedoor.llm.stretches import (
    SPANS_TYPE,
    Windows,
    sortable_doc_ids,
    group_spans_by_text,
)
from stagedoor.llm.suffix_search import (
    WIDE_SYMBOL_BYTES,
    min_id_mask,
    find_repeated_windows,
    trim_to_shared_windows,
)
from stagedoor.llm.texts import ByteBatch, sliding_uint64, span_hashes, iter_text_slices

# Content-defined chunking: about one in 2 ** _CHUNK_BITS positions starts a chunk, subject to these size limits.
_CHUNK_BITS, _MIN_CHUNK, _MAX_CHUNK = 7, 24, 384
# Chunk keys are salted per group of this many blocks, so even a chunk found in every block cannot overload a shard.
MEETING_BLOCKS = 4096

_PIECES_SCHEMA = message_schema(
    **TEXT_FIELDS,
    key="int",
    doc_id="bigint",
    start="int",
    found_start="int",
    found_end="int",
)
# Half-open ranges of the block offsets at which a repeated window starts.
_REPEATS_SCHEMA = message_schema(start="int", end="int")
# Yields tables of pieces, each paired with the repeated windows found in it.
_SearchFunction = Callable[[int, pa.Table], Iterator[tuple[pa.Table, pa.Table]]]


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and
    ``kept_bytes``, which is binary because a removal may split a character. Existing columns with those
    names are replaced, and all others pass through. Substrings are matched against the original input
    and never cross document boundaries.

    A null text is treated as empty, and each text must fit in a single task. Rows that share an id are
    not deduplicated against each other. Null ids sort last. Empty input returns no rows.
    """
    blocks = DocumentBlocks.of(docs, block_bytes)
    windows = Windows(ByteBatch, min_bytes, blocks.count)
    chunks_df = blocks.send(partial(_emit_chunks, windows), _PIECES_SCHEMA)
    coarse_repeats_df = materialize(
        apply_per_recipient(
            chunks_df,
            partial(_find_repeats, _search_chunks, min_bytes),
            _REPEATS_SCHEMA,
        )
    )

    anchors_df = windows.census(
        _UnresolvedBlocks(
            blocks.rows, blocks.count, blocks.names, coarse_repeats_df, min_bytes
        )
    )
    anchors_and_repeats_df = anchors_df.unionByName(
        coarse_repeats_df, allowMissingColumns=True
    )
    stretches_df = blocks.receive(
        anchors_and_repeats_df, partial(_emit_stretches, windows), _PIECES_SCHEMA
    )
    fine_repeats_df = apply_per_recipient(
        stretches_df,
        partial(_find_repeats, _search_stretches, min_bytes),
        _REPEATS_SCHEMA,
    )
    schema = f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary"
    return blocks.annotate(
        coarse_repeats_df.union(fine_repeats_df),
        partial(_remove_repeats, min_bytes),
        schema,
    )


@dataclass(frozen=True)
class _UnresolvedBlocks(DocumentBlocks):
    """Document blocks whose ``send`` only processes text with windows not already covered by ``repeats``."""

    repeats: DataFrame
    length: int

    def send(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        get_unresolved = partial(_get_unresolved_text, self.length)
        return self.receive(
            self.repeats,
            lambda block, rows, repeats: func(block, get_unresolved(rows, repeats)),
            schema,
        )


def _emit_chunks(windows: Windows, block: int, rows: pa.Table) -> pa.Table:
    chunks = pa.concat_tables(
        _iter_chunks(rows, windows.length, salt=block // MEETING_BLOCKS)
    )
    is_first = _first_of_each_key(chunks)
    return _pack_pieces(
        windows,
        block,
        chunks.filter(is_first),
        find_repeated_windows(chunks, is_first, windows.length, WIDE_SYMBOL_BYTES),
    )


def _iter_chunks(rows: pa.Table, length: int, salt: int) -> Iterator[pa.Table]:
    """Yield chunks that cover each window of a block exactly once, keyed by a salted hash of their first window."""
    doc_ids, base = sortable_doc_ids(rows), 0
    for batch in iter_text_slices(rows["text"]):
        texts = ByteBatch.of(rows["text"][batch])
        candidate_boundaries = np.flatnonzero(
            sliding_uint64(texts.data) * GOLDEN_RATIO_64 >> 64 - _CHUNK_BITS == 0
        )
        boundaries = np.union1d(
            candidate_boundaries[
                np.diff(candidate_boundaries, prepend=0) >= _MIN_CHUNK
            ],
            texts.offsets,
        )
        counts = -(-np.diff(boundaries) // _MAX_CHUNK)
        starts = (
            np.repeat(boundaries[:-1], counts) + concat_ranges(0, counts) * _MAX_CHUNK
        )
        text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts, len(texts.data))[1:] + length - 1,
            texts.offsets[text_idx + 1],
        )
        text_idx, starts, ends = [
            values[ends - starts >= length] for values in (text_idx, starts, ends)
        ]
        keys = mix64(span_hashes(texts.data, starts, starts + length) + np.uint64(salt))
        columns = [
            texts.cut(starts, ends),
            keys,
            doc_ids[batch][text_idx],
            base + starts,
        ]
        yield pa.table(columns, names=["text", "key", "doc_id", "start"])
        base += texts.offsets[-1]


def _get_unresolved_text(length: int, rows: pa.Table, repeats: pa.Table) -> pa.Table:
    """Return the ``doc_id``, ``text`` and block offset (``origin``) of each run of windows not yet marked as repeated."""
    texts = ByteBatch.of(rows["text"])
    repeat_starts, repeat_ends = merge_spans(*_unpack_runs(repeats), texts.offsets)
    starts = np.sort(np.concatenate([texts.offsets[:-1], repeat_ends]))
    ends = np.sort(np.concatenate([repeat_starts + length - 1, texts.offsets[1:]]))
    starts, ends = [values[ends - starts >= length] for values in (starts, ends)]
    doc_ids = sortable_doc_ids(rows)[
        np.searchsorted(texts.offsets, starts, "right") - 1
    ]
    return pa.table(
        {"doc_id": doc_ids, "text": texts.cut(starts, ends), "origin": starts}
    )


def _emit_stretches(
    windows: Windows, block: int, rows: pa.Table, known: pa.Table
) -> pa.Table:
    unresolved = _get_unresolved_text(windows.length, rows, known)
    offsets = ByteBatch.of(unresolved["text"]).offsets
    shifts = numbers(unresolved["origin"]) - offsets[:-1]

    def to_block_offsets(table: pa.Table) -> pa.Table:
        shift = shifts[np.searchsorted(offsets, numbers(table["start"]), "right") - 1]
        shifted_columns = {
            name: numbers(table[name]) + shift for name in ("start", "end")
        }
        return pa.table(
            {
                name: shifted_columns.get(name, table[name])
                for name in table.column_names
            }
        )

    stretches, local_repeats = windows.candidates(
        unresolved, known, partial(_search_duplicates, windows.length)
    )
    return _pack_pieces(
        windows, block, to_block_offsets(stretches), to_block_offsets(local_repeats)
    )


def _search_duplicates(length: int, stretches: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Suffix-sort identical stretches together. Return the stretches with unresolved windows, and the repeats found."""
    _, text_codes = factorize(stretches["text"])
    keyed_by_text = stretches.drop_columns("key").append_column(
        "key", pa.array(text_codes)
    )
    repeats = find_repeated_windows(
        keyed_by_text, _first_of_each_key(keyed_by_text), length, WIDE_SYMBOL_BYTES
    )
    repeat_counts = np.bincount(
        numbers(repeats["piece"]),
        numbers(repeats["end"]) - numbers(repeats["start"]),
        len(text_codes),
    )
    return (
        stretches.filter(
            repeat_counts <= np.diff(ByteBatch.of(stretches["text"]).offsets) - length
        ),
        repeats,
    )


def _pack_pieces(
    windows: Windows, block: int, pieces: pa.Table, local_repeats: pa.Table
) -> pa.Table:
    """Pack pieces into messages partitioned by key, plus the block's local repeats, which a shard only forwards."""
    keys = numbers(pieces["key"])
    piece_messages = pack_texts(
        windows.shard_of(keys),
        block,
        whole(pieces["text"]),
        key=keys.astype(np.int32),
        doc_id=numbers(pieces["doc_id"]),
        start=numbers(pieces["start"]).astype(np.int32),
    )
    starts, ends = (
        numbers(local_repeats[name]).astype(np.int32) for name in ("start", "end")
    )
    repeat_messages = pack(
        np.full(len(starts), block), block, found_start=starts, found_end=ends
    )
    return pa.concat_tables(
        [piece_messages, repeat_messages], promote_options="default"
    )


def _find_repeats(
    search: _SearchFunction, length: int, shard: int, parcels: pa.Table
) -> pa.Table:
    """Return messages telling each block which of its windows also occur in an earlier document."""
    metadata = {name: unpack(parcels, name) for name in ("key", "doc_id", "start")}
    received = pa.table(
        {"text": unpack_texts(parcels), "block": senders(parcels, "key"), **metadata}
    )
    repeat_ranges = [
        (senders(parcels, "found_start"), *_unpack_runs(parcels, "found_"))
    ]
    for pieces, repeats in search(length, received):
        repeat_ranges.append(
            (
                numbers(pieces["block"].take(repeats["piece"])),
                numbers(repeats["start"]),
                numbers(repeats["end"]),
            )
        )
    blocks, starts, ends = map(np.concatenate, zip(*repeat_ranges))
    return pack(blocks, shard, start=starts.astype(np.int32), end=ends.astype(np.int32))


def _search_chunks(
    length: int, chunks: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    yield chunks, find_repeated_windows(
        chunks, _first_of_each_key(chunks), length, WIDE_SYMBOL_BYTES
    )


def _search_stretches(
    length: int, stretches: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Find identical stretches with the cheaper wide-symbol sort, then search the rest exhaustively at byte level."""
    stretches = trim_to_shared_windows(stretches, length)
    unresolved, repeats = _search_duplicates(length, stretches)
    yield stretches, repeats
    unresolved = trim_to_shared_windows(unresolved, length)
    yield unresolved, find_repeated_windows(
        unresolved,
        min_id_mask(factorize(unresolved["text"])[1], numbers(unresolved["doc_id"])),
        length,
    )


def _first_of_each_key(pieces: pa.Table) -> np.ndarray:
    return min_id_mask(numbers(pieces["key"]), numbers(pieces["doc_id"]))


def _unpack_runs(parcels: pa.Table, prefix: str = "") -> list[np.ndarray]:
    return [
        numbers(unpack(parcels, prefix + name)).astype(np.int64)
        for name in ("start", "end")
    ]


def _remove_repeats(
    length: int, rows: pa.Table, repeats: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    texts = ByteBatch.of(rows["text"])
    starts, ends = _unpack_runs(repeats)
    starts, ends = merge_spans(starts, ends + length - 1, texts.offsets)
    spans, n_removed = group_spans_by_text(starts, ends, texts.offsets)
    kept_bytes = texts.without(starts, ends)
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": n_removed,
        "removed_spans": spans,
        "kept_bytes": kept_bytes,
    }
