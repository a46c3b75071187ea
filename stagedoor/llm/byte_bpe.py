"""Byte-level BPE encoding and decoding using a token rank file.

Texts are pre-tokenized into pieces. The distinct pieces of a batch are bucketed by length, with one
padded matrix per bucket. At every step, each row merges its leftmost lowest-ranked pair, the two
resulting pairs are looked up in a hash table, and the matrix is compacted.

The cost of a row is quadratic in its width, so a very long piece is split into overlapping rows. A
token sequence is a text's encoding if and only if every adjacent pair is the encoding of its own
bytes. Two rows can therefore be spliced at any token they share at the same byte offset, giving the
same result as a single row.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stagedoor.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    factorize,
    to_list_array,
    numbers,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from stagedoor.llm.texts import SPACE, ByteBatch, broadcast_model

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

MAX_ROW_WIDTH = 512
_OVERLAP = 64
_NO_MERGE = np.iinfo(np.int32).max
_BATCH_BYTES = 1 << 20
_TOKEN_IDS = "token_ids array<int>"
_DECODED = "decoded binary"

# Ordered (start byte offset, token id) pairs.
_PositionedTokens = list[tuple[int, int]]


class Vocabulary:
    """Tokens indexed by rank, with an open-addressing hash table that maps token pairs to their merged token."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = numbers(pc.binary_length(self._tokens))
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._slot_bits = (4 * len(merges) + 1).bit_length()
        self._pairs = np.full(1 << self._slot_bits, -1, np.int64)
        self._merged = np.full(1 << self._slot_bits, _NO_MERGE, np.int32)
        for slot, (pair, rank) in zip(
            self._home_slots(np.fromiter(merges, np.int64)).tolist(), merges.items()
        ):
            while self._pairs[slot] >= 0:
                slot = (slot + 1) % len(self._pairs)
            self._pairs[slot], self._merged[slot] = pair, rank

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        return cls([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Phrases and pieces are deduplicated so each is processed only once."""
        phrases, text_offsets = _split_phrases(texts)
        phrases, phrase_idx = factorize(phrases)
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        piece_lists = [
            pretokenize(phrase.decode(errors="replace"))
            for phrase in phrases.to_numpy(zero_copy_only=False)
        ]
        pieces, piece_idx = factorize(
            pa.array(list(chain.from_iterable(piece_lists)), pa.large_string())
        )

        ids, starts, counts = self._encode_pieces(pieces.cast(pa.large_binary()))
        phrase_offsets = lengths_to_offsets(
            np.fromiter(map(len, piece_lists), np.int64)
        )
        for parts, part_offsets in (
            (piece_idx, phrase_offsets),
            (phrase_idx, text_offsets),
        ):
            ids = ids[concat_ranges(starts[parts], counts[parts])]
            offsets = lengths_to_offsets(counts[parts])[part_offsets]
            starts, counts = offsets[:-1], np.diff(offsets)
        return to_list_array(offsets, ids)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = ByteBatch.of(self._tokens.take(token_ids.flatten()))
        offsets = lengths_to_offsets(numbers(token_ids.value_lengths().fill_null(0)))
        return to_binary_array(tokens.offsets[offsets], tokens.data).cast(pa.binary())

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each piece's start and token count. A piece's ids start at its byte offset."""
        raw = ByteBatch.of(pieces)
        ids = self._byte_ids[raw.data]
        starts = raw.offsets[:-1]
        counts = np.diff(raw.offsets)
        # A piece found in the vocabulary becomes a single token, even if merges would not produce it.
        piece_ids = numbers(pc.index_in(pieces, self._tokens).fill_null(-1))
        ids[starts[piece_ids >= 0]], counts[piece_ids >= 0] = (
            piece_ids[piece_ids >= 0],
            1,
        )

        long_idx = np.flatnonzero(counts > MAX_ROW_WIDTH)
        for piece, merged in zip(
            long_idx,
            self._merge_long_pieces(
                ids, starts[long_idx], starts[long_idx] + counts[long_idx]
            ),
        ):
            ids[starts[piece] : starts[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )
        pending = np.flatnonzero((counts > 1) & (np.diff(raw.offsets) <= MAX_ROW_WIDTH))
        # Two buckets per doubling in length keep padding below a third of each matrix.
        bucket_ids = np.ceil(2 * np.log2(counts[pending]))
        for bucket in (
            pending[bucket_ids == bucket_id] for bucket_id in np.unique(bucket_ids)
        ):
            counts[bucket] = self._merge_rows(ids, starts[bucket], counts[bucket])
        return ids, starts, counts

    def _merge_rows(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to one length bucket, updating ``ids`` in place, and return the new piece lengths."""
        columns = np.arange(counts.max())
        tokens = ids[np.minimum(starts[:, None] + columns, len(ids) - 1)]
        # Each cell holds the rank of merging its token with the next one. Padding never merges.
        ranks = np.full(tokens.shape, _NO_MERGE, np.int32)
        has_next = columns[:-1] < counts[:, None] - 1
        ranks[:, :-1][has_next] = self._look_up(
            tokens[:, :-1][has_next], tokens[:, 1:][has_next]
        )

        pieces, counts = np.arange(len(starts)), counts.copy()
        while len(pieces):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged != _NO_MERGE
            done, columns = pieces[~active], np.arange(tokens.shape[1])
            ids[concat_ranges(starts[done], counts[done])] = tokens[~active][
                columns < counts[done, None]
            ]

            # Drop finished rows, and remove the second cell of the merged pair from each active row.
            keep_mask = active[:, None] & (columns != merge_pos[:, None] + 1)
            pieces, merge_pos, merged = (
                pieces[active],
                merge_pos[active],
                merged[active],
            )
            tokens, ranks = (
                matrix[keep_mask].reshape(len(pieces), len(columns) - 1)
                for matrix in (tokens, ranks)
            )
            counts[pieces] -= 1

            rows = np.arange(len(pieces))
            tokens[rows, merge_pos], ranks[rows, merge_pos] = merged, _NO_MERGE
            for left, in_bounds in (
                (merge_pos - 1, merge_pos > 0),
                (merge_pos, merge_pos + 1 < counts[pieces]),
            ):
                row, left = rows[in_bounds], left[in_bounds]
                ranks[row, left] = self._look_up(
                    tokens[row, left], tokens[row, left + 1]
                )
        return counts

    def _merge_long_pieces(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the token ids of each long piece. The overlapping rows of all pieces are merged in one matrix."""

        @cache
        def encode_span(id_bytes: bytes) -> _PositionedTokens:
            span_ids = np.frombuffer(id_bytes, ids.dtype)
            return next(self._merge_spans(span_ids, [(0, len(span_ids))]))

        piece_spans = [
            [
                (pos, min(pos + MAX_ROW_WIDTH, end))
                for pos in range(start, end - _OVERLAP, MAX_ROW_WIDTH - _OVERLAP)
            ]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        rows = self._merge_spans(ids, list(chain.from_iterable(piece_spans)))
        for spans in piece_spans:
            tokens = next(rows)
            for (_, end), row in zip(spans[1:], rows):
                # In periodic text a row may never align. Re-encode it from an earlier token, doubling the lookback.
                lookback = 2
                while not _merge_overlapping_tokens(tokens, row):
                    start, lookback = (
                        tokens[-min(lookback, len(tokens))][0],
                        2 * lookback,
                    )
                    row = [
                        (start + pos, token)
                        for pos, token in encode_span(ids[start:end].tobytes())
                    ]
            yield [token for _, token in tokens]

    def _merge_spans(
        self, ids: np.ndarray, spans: list[tuple[int, int]]
    ) -> Iterator[_PositionedTokens]:
        starts, ends = np.array(spans).T
        span_ids = ids[concat_ranges(starts, ends - starts)]
        offsets = lengths_to_offsets(ends - starts)[:-1]
        for start, offset, count in zip(
            starts, offsets, self._merge_rows(span_ids, offsets, ends - starts)
        ):
            tokens = span_ids[offset : offset + count]
            yield list(
                zip(
                    (start + lengths_to_offsets(self._lengths[tokens])).tolist(),
                    tokens.tolist(),
                )
            )

    def _home_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - self._slot_bits).view(
            np.int64
        )

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token's rank for each pair, or ``_NO_MERGE`` if the pair cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._home_slots(pairs)
        probing = np.arange(len(pairs))
        while len(probing):
            stored_pairs = self._pairs[slots[probing]]
            probing = probing[(stored_pairs >= 0) & (stored_pairs != pairs[probing])]
            slots[probing] = (slots[probing] + 1) % len(self._pairs)
        return self._merged[slots]


def _merge_overlapping_tokens(
    tokens: _PositionedTokens, row: _PositionedTokens
) -> bool:
    """Splice ``row`` into ``tokens`` in place at their first shared token. Return False if they share none."""
    if row[0][0] == tokens[0][0]:
        tokens[:] = row
        return True
    token_to_idx = {
        tokens[i]: i for i in range(bisect_left(tokens, row[0][:1]), len(tokens))
    }
    match_idx = next((i for i, token in enumerate(row) if token in token_to_idx), None)
    if match_idx is not None:
        tokens[token_to_idx[row[match_idx]] :] = row[match_idx:]
    return match_idx is not None


def _split_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into phrases before every space that follows a printable ASCII character.

    Returns the phrases and each text's offset into them. Splitting here is safe because
    ``SPLIT_PATTERN`` never matches or looks ahead across such a boundary.
    """
    raw = ByteBatch.of(texts)
    is_boundary = np.zeros(len(raw.data) + 1, bool)
    is_boundary[1:-1] = (
        (raw.data[1:] == SPACE) & (raw.data[:-1] > SPACE) & (raw.data[:-1] <= ord("~"))
    )
    is_boundary[raw.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(bounds, raw.data), np.searchsorted(bounds, raw.offsets)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column encoding each full ``text``, without special tokens.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Each row is
    encoded independently, regardless of its id, and its text must fit in a single task. Empty input
    returns no rows. No shuffle is required.
    """
    return _with_computed_columns(
        docs,
        "text",
        pc.binary_length,
        lambda texts: [vocabulary.encode(texts)],
        _TOKEN_IDS,
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the bytes of each row's ``token_ids``.

    A null list or null id decodes to no bytes. An out-of-vocabulary id raises an error.
    """
    return _with_computed_columns(
        df,
        "token_ids",
        pc.list_value_length,
        lambda ids: [vocabulary.decode(ids)],
        _DECODED,
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, ``decoded`` and ``packed_ids`` (the ids as little-endian 32-bit integers) in one pass."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        packed = to_binary_array(
            4 * numbers(ids.offsets), numbers(ids.values).astype("<i4").view(np.uint8)
        )
        return [ids, vocabulary.decode(ids), packed.cast(pa.binary())]

    return _with_computed_columns(
        docs,
        "text",
        pc.binary_length,
        round_trip,
        f"{_TOKEN_IDS}, {_DECODED}, packed_ids binary",
    )


def _with_computed_columns(
    df: DataFrame,
    input_col: str,
    size_func: Callable[[pa.Array], pa.Array],
    func: Callable[[pa.Array], list[pa.Array]],
    schema: str,
) -> DataFrame:
    """Append the columns that ``func`` computes from ``input_col``. Batches are sliced to bound worker memory."""
    added = StructType.fromDDL(schema)
    names = df.drop(*added.names).columns
    aliased = df.drop(*added.names).toDF(
        *(name if name == input_col else f"_{i}" for i, name in enumerate(names))
    )
    out_schema = StructType(aliased.schema.fields + added.fields)
    load_func = broadcast_model(df.sparkSession, func)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = load_func()
        for batch in batches:
            for chunk in slice_by_size(
                numbers(size_func(batch[input_col]).fill_null(0)), _BATCH_BYTES
            ):
                yield pa.record_batch(
                    [*batch[chunk].columns, *compute(batch[chunk][input_col])],
                    names=out_schema.names,
                )

    return aliased.mapInArrow(append_columns, out_schema).toDF(*names, *added.names)
