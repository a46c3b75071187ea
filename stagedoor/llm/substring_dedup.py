"""Word-level substring deduplication with Aho-Corasick automata.

1. Candidate stretches are shuffled to shards (see ``stretches``), where their windows are compared
   exactly. This confirms the repeated passages and identifies the first document containing each.
2. Confirmed passages are partitioned by the document blocks that need them and compiled into
   automata of bounded size. No automaton grows with the corpus, and none is broadcast.
3. Each document is scanned in full by its block's automata to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagedoor.llm.arrays import (
    factorize,
    group_minimum,
    merge_spans,
    numbers,
    slice_by_size,
    whole,
)
from stagedoor.llm.blocks import BLOCK_BYTES, DocumentBlocks
from stagedoor.llm.parcels import (
    TEXT_FIELDS,
    apply_per_recipient,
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
from stagedoor.llm.texts import ByteBatch, TokenizedBatch

# Approximate number of passage words per automaton, which uses about 100 MB.
AUTOMATON_WORDS = 500_000
# Approximate number of words scanned per batch when collecting matches.
_SCAN_WORDS = 50_000
# The automaton scans a state's transitions linearly, so each word is encoded as digits of only a few bits.
_DIGIT_BITS = 6


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open ranges of word indices) and
    ``kept_text``, which preserves the whitespace between the remaining words. Windows are matched against
    the original input, and words are compared exactly, ignoring the whitespace between them.

    A null text has no words and stays null. Rows that share an id are not deduplicated against each
    other. Null ids sort last. Empty input returns no rows.
    """
    blocks = DocumentBlocks.of(docs, block_bytes)
    windows = Windows(TokenizedBatch, window_words, blocks.count)
    candidates_df = blocks.receive(
        windows.census(blocks),
        partial(_emit_candidates, windows),
        message_schema(**TEXT_FIELDS, doc_id="bigint", last_id="bigint"),
    )
    passages_df = apply_per_recipient(
        candidates_df,
        partial(_verify_candidates, windows),
        message_schema(**TEXT_FIELDS, first_id="bigint"),
    )
    schema = f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
    return blocks.annotate(passages_df, _remove_occurrences, schema)


def _emit_candidates(
    windows: Windows, block: int, rows: pa.Table, census: pa.Table
) -> pa.Table:
    stretches, _ = windows.candidates(rows, census)
    texts, doc_ids, last_ids = (
        whole(stretches[name]) for name in ("text", "doc_id", "last_id")
    )
    return pack_texts(
        windows.shard_of(numbers(stretches["key"])),
        block,
        texts,
        doc_id=doc_ids,
        last_id=last_ids,
    )


def _verify_candidates(windows: Windows, shard: int, proposals: pa.Table) -> pa.Table:
    """Send each block the passages that one of its documents shares with an earlier document."""

    def encode_windows(
        words: TokenizedBatch, _: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        return factorize(words.cut(starts, starts + windows.length))[1]

    texts = unpack_texts(proposals)
    doc_ids, last_ids = (
        numbers(unpack(proposals, name)) for name in ("doc_id", "last_id")
    )
    passages = windows.passages(texts, doc_ids, last_ids, encode_windows)
    words = TokenizedBatch.of(texts)
    starts = words.offsets[passages.stretch] + passages.offset
    blocks = senders(proposals, "doc_id")[passages.stretch]
    return pack_texts(
        blocks,
        shard,
        words.cut(starts, starts + passages.length),
        first_id=passages.first_id,
    )


def _remove_occurrences(
    rows: pa.Table, confirmed: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    words = TokenizedBatch.of(rows["text"])
    passages, passage_codes = factorize(unpack_texts(confirmed))
    first_ids = group_minimum(passage_codes, numbers(unpack(confirmed, "first_id")))
    matches = [
        np.zeros((2, 0), np.int64),
        *_find_later_occurrences(
            words, sortable_doc_ids(rows), TokenizedBatch.of(passages), first_ids
        ),
    ]
    starts, ends = merge_spans(*np.concatenate(matches, axis=1), words.offsets)
    spans, n_removed = group_spans_by_text(starts, ends, words.offsets)
    kept_text = _remove_word_spans(whole(rows["text"]), words, starts, ends)
    return {
        "n_words": np.diff(words.offsets),
        "n_removed": n_removed,
        "removed_spans": spans,
        "kept_text": kept_text,
    }


def _find_later_occurrences(
    words: TokenizedBatch,
    doc_ids: np.ndarray,
    passages: TokenizedBatch,
    first_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word spans where a passage occurs in a document later than the first one containing it."""
    if not len(first_ids):
        return
    symbols, width = _encode_fixed_width(
        pa.concat_arrays([words.spellings(), passages.spellings()])
    )
    lengths = np.diff(passages.offsets)
    bounds = ((words.offsets[-1] + passages.offsets) * width).tolist()
    for passage_batch in slice_by_size(lengths, AUTOMATON_WORDS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, (start, end) in enumerate(
            pairwise(bounds[passage_batch.start : passage_batch.stop + 1]),
            passage_batch.start,
        ):
            automaton.add_word(symbols[start:end], index)
        automaton.make_automaton()

        for text_batch in slice_by_size(np.diff(words.offsets), _SCAN_WORDS):
            scan_start = words.offsets[text_batch.start]
            scan_end = words.offsets[text_batch.stop]
            matches = np.fromiter(
                chain.from_iterable(
                    automaton.iter(symbols[scan_start * width : scan_end * width])
                ),
                np.int64,
            )
            ends = scan_start + matches[::2] // width + 1
            passage_idx = matches[1::2]
            starts = ends - lengths[passage_idx]
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            is_duplicate = (ends <= words.offsets[text_idx + 1]) & (
                doc_ids[text_idx] > first_ids[passage_idx]
            )
            yield merge_spans(starts[is_duplicate], ends[is_duplicate], words.offsets)


def _encode_fixed_width(words: pa.Array) -> tuple[str, int]:
    """Encode the words as one string with a fixed number of symbols per word; return the string and that width.

    Each digit position uses a disjoint set of symbols, so a match can only start at a word boundary.
    """
    vocabulary, codes = factorize(words)
    width = -(-len(vocabulary).bit_length() // _DIGIT_BITS)
    positions = np.arange(width, dtype=np.uint32)
    digits = (
        codes.astype(np.uint32)[:, None] >> positions * _DIGIT_BITS
        & (1 << _DIGIT_BITS) - 1
    )
    return (digits | positions << _DIGIT_BITS).astype("<u2").tobytes().decode(
        "utf-16-le"
    ), width


def _remove_word_spans(
    texts: pa.Array, words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given word spans, and the whitespace following each, from the texts."""
    raw = ByteBatch.of(texts)
    text_ends = raw.offsets[np.searchsorted(words.offsets, starts, "right")]
    byte_offsets = np.append(words.origins, len(raw.data))
    kept_text = (
        raw.without(byte_offsets[starts], np.minimum(byte_offsets[ends], text_ends))
        .cast(pa.binary())
        .view(pa.string())
    )
    return kept_text.take(
        pa.array(np.arange(len(kept_text)), mask=numbers(texts.is_null()))
    )
