"""Suffix array search for windows of text that also occur in an earlier document.

Pieces of text with the same ``key`` are concatenated and suffix-sorted. Suffixes that start with the
same window are then adjacent, which gives the smallest ``doc_id`` containing that window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stagedoor.llm.arrays import (
    run_start_mask,
    factorize,
    numbers,
    lengths_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    find_runs,
)
from stagedoor.llm.suffix_sort import suffix_arrays
from stagedoor.llm.texts import SLICE_BYTES, ByteBatch, sliding_uint64

WIDE_SYMBOL_BYTES = 8

_PREFIX_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(WIDE_SYMBOL_BYTES + 1)], np.uint64
)
# Approximate number of symbols suffix-sorted per batch.
_SORT_SYMBOLS = 1 << 18
# Each suffix array holds a key's sources plus about max(this value, source size) symbols from its other pieces.
_GROUP_SYMBOLS = 256


def min_id_mask(kinds: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask selecting one row with the smallest id for each distinct value in ``kinds``."""
    order = np.lexsort([doc_ids, kinds])
    mask = np.zeros(len(kinds), bool)
    mask[order[run_start_mask(kinds[order])]] = True
    return mask


def trim_to_shared_windows(pieces: pa.Table, length: int) -> pa.Table:
    """Trim each piece to the span of its windows whose hash also occurs under another id; drop pieces with none.

    Sorting costs far more than hashing, and a window with a unique hash is neither a duplicate nor the source of one.
    """
    keys = numbers(pieces["key"])
    row_idx = np.flatnonzero(_shared_value_mask(keys, numbers(pieces["doc_id"])))
    row_idx = row_idx[np.argsort(keys[row_idx])]
    pieces, key_offsets = pieces.take(row_idx), lengths_to_offsets(
        find_runs(keys[row_idx])[1]
    )
    batches = slice_by_size(
        np.diff(ByteBatch.of(pieces["text"]).offsets[key_offsets]), SLICE_BYTES
    )
    return pa.concat_tables(
        _trim(pieces[key_offsets[batch.start] : key_offsets[batch.stop]], length)
        for batch in batches
    )


def find_repeated_windows(
    pieces: pa.Table, is_source: np.ndarray, length: int, symbol_bytes: int = 1
) -> pa.Table:
    """Return runs of repeated windows as a ``piece`` row index and a range ``[start, end)`` of window starts.

    Each piece has a ``text`` of at least ``length`` bytes, a ``key``, a ``doc_id`` and a ``start``. Finds every
    window that also occurs in a source piece (marked by ``is_source``) with the same key and a smaller id.
    A key's other pieces are distributed across several suffix arrays, so no array grows with their number.

    ``symbol_bytes`` (at most ``WIDE_SYMBOL_BYTES``) sets the bytes per symbol. Wider symbols are proportionally
    cheaper and produce no false positives, but only find repeats aligned relative to the starts of their pieces.
    """
    texts = ByteBatch.of(pieces["text"])
    doc_ids = numbers(pieces["doc_id"])
    piece_starts = numbers(pieces["start"])
    grams = sliding_uint64(texts.data)
    n_windows = np.diff(texts.offsets) - length + 1
    # Number of symbols needed to cover every window starting in the first one. A piece's last symbols are zero-padded.
    width = -(-(length + symbol_bytes - 1) // symbol_bytes)
    sizes = (n_windows - 1) // symbol_bytes + width
    members, counts = _build_sort_groups(
        numbers(pieces["key"]), doc_ids, sizes, is_source
    )
    group_offsets = lengths_to_offsets(counts)
    bounds = lengths_to_offsets(sizes[members])[group_offsets]

    repeats = [np.zeros((3, 0), np.int64)]
    for batch in slice_by_size(np.diff(bounds), _SORT_SYMBOLS) if len(members) else ():
        batch_members = members[group_offsets[batch.start] : group_offsets[batch.stop]]
        member_idx = owners(sizes[batch_members])
        byte_offsets = concat_ranges(0, sizes[batch_members]) * symbol_bytes
        piece_idx = batch_members[member_idx]
        symbols = _encode_symbols(
            grams,
            texts.offsets[piece_idx] + byte_offsets,
            texts.offsets[piece_idx + 1],
            symbol_bytes,
        )
        suffixes = suffix_arrays(
            symbols, bounds[batch.start : batch.stop + 1] - bounds[batch.start]
        )
        windows_per_symbol = np.clip(
            n_windows[piece_idx] - byte_offsets, 0, symbol_bytes
        )
        suffixes = suffixes[windows_per_symbol[suffixes] > 0]

        prefixes = np.ndarray(
            len(symbols) - width + 1,
            f"S{width * symbols.itemsize}",
            symbols,
            0,
            symbols.strides,
        )
        match_starts, match_counts = find_runs(
            prefixes[suffixes], windows_per_symbol[suffixes]
        )
        suffix_doc_ids = doc_ids[piece_idx[suffixes]]
        is_duplicate = np.zeros(len(symbols), bool)
        is_duplicate[suffixes] = suffix_doc_ids > np.repeat(
            np.minimum.reduceat(suffix_doc_ids, match_starts), match_counts
        )

        first_idx, run_lengths = find_runs(is_duplicate, member_idx)
        first_idx, last_idx = (
            first_idx[is_duplicate[first_idx]],
            (first_idx + run_lengths - 1)[is_duplicate[first_idx]],
        )
        base = piece_starts[piece_idx[first_idx]]
        repeats.append(
            np.stack(
                [
                    piece_idx[first_idx],
                    base + byte_offsets[first_idx],
                    base + byte_offsets[last_idx] + windows_per_symbol[last_idx],
                ]
            )
        )
    return pa.table(
        list(np.concatenate(repeats, axis=1)), names=["piece", "start", "end"]
    )


def _encode_symbols(
    grams: np.ndarray, starts: np.ndarray, ends: np.ndarray, symbol_bytes: int
) -> np.ndarray:
    """Encode each distinct sequence of ``symbol_bytes`` bytes as a small integer, zero-padding past the end of a piece."""
    values = (
        grams[np.minimum(starts, ends - 1)]
        & _PREFIX_BYTE_MASKS[np.clip(ends - starts, 0, symbol_bytes)]
    )
    return (
        values.astype(np.uint8)
        if symbol_bytes == 1
        else factorize(pa.array(values))[1].astype(np.int32)
    )


def _trim(pieces: pa.Table, length: int) -> pa.Table:
    texts = ByteBatch.of(pieces["text"])
    n_windows = np.diff(texts.offsets) - length + 1
    piece_idx, starts = owners(n_windows), concat_ranges(texts.offsets[:-1], n_windows)
    is_shared = _shared_value_mask(
        texts.gram_hashes(length)[starts], numbers(pieces["doc_id"])[piece_idx]
    )
    piece_idx, starts = piece_idx[is_shared], starts[is_shared]
    run_starts, run_lengths = find_runs(piece_idx)
    piece_idx, starts, ends = (
        piece_idx[run_starts],
        starts[run_starts],
        starts[run_starts + run_lengths - 1] + length,
    )
    trimmed = {
        "text": texts.cut(starts, ends),
        "start": numbers(pieces["start"])[piece_idx]
        + starts
        - texts.offsets[piece_idx],
    }
    return pa.table(
        {
            name: numbers(pieces[name])[piece_idx]
            for name in pieces.column_names
            if name not in trimmed
        }
        | trimmed
    )


def _shared_value_mask(values: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose value also occurs under another id."""
    order = np.argsort(values)
    mask = np.zeros(len(values), bool)
    (run_starts, run_lengths), ids_by_value = find_runs(values[order]), doc_ids[order]
    mask[order] = np.repeat(
        np.minimum.reduceat(ids_by_value, run_starts)
        != np.maximum.reduceat(ids_by_value, run_starts),
        run_lengths,
    )
    return mask


def _build_sort_groups(
    keys: np.ndarray, doc_ids: np.ndarray, sizes: np.ndarray, is_source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return piece indices grouped by suffix array, and each group's piece count. Keys with a single id are skipped."""
    unique_keys, key_codes = np.unique(keys, return_inverse=True)
    row_idx = np.flatnonzero(_shared_value_mask(key_codes, doc_ids))
    row_idx = row_idx[np.argsort(key_codes[row_idx], kind="stable")]
    source_idx = row_idx[is_source[row_idx]]
    other_idx = row_idx[~is_source[row_idx]]

    source_size, other_size = (
        np.bincount(key_codes[idx], sizes[idx], len(unique_keys))
        for idx in (source_idx, other_idx)
    )
    n_groups = np.maximum(
        np.ceil(other_size / np.maximum(source_size, _GROUP_SYMBOLS)), 1
    ).astype(np.int64)
    first_group = lengths_to_offsets(n_groups)
    rank_in_key = concat_ranges(0, np.bincount(key_codes[other_idx]))
    piece_idx = np.concatenate(
        [np.repeat(source_idx, n_groups[key_codes[source_idx]]), other_idx]
    )
    group_ids = np.concatenate(
        [
            concat_ranges(
                first_group[key_codes[source_idx]], n_groups[key_codes[source_idx]]
            ),
            first_group[key_codes[other_idx]]
            + rank_in_key % n_groups[key_codes[other_idx]],
        ]
    )
    # Batch groups of similar size together so that their sorts finish in about the same number of steps.
    order = np.lexsort([group_ids, np.bincount(group_ids, sizes[piece_idx])[group_ids]])
    return piece_idx[order], find_runs(group_ids[order])[1]
