"""Assign ids to a corpus's full vocabulary by descending frequency, and encode texts as lists of those ids.

ASCII letters are lowercased. The vocabulary grows with the corpus, so it stays in a distributed table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod

from stagedoor.llm.arrays import (
    to_binary_array,
    run_start_mask,
    factorize,
    numbers,
    lengths_to_offsets,
    concat_ranges,
    whole,
)
from stagedoor.llm.blocks import BLOCK_BYTES, DocumentBlocks, materialize
from stagedoor.llm.parcels import (
    apply_per_recipient,
    restore_request_order,
    pack,
    message_schema,
    senders,
    unpack,
)
from stagedoor.llm.texts import (
    ByteBatch,
    is_space,
    lower_ascii,
    span_hashes,
    iter_text_slices,
)
from stagedoor.llm.varints import to_varints
from stagedoor.operators.ordering import with_exclusive_cumsum

# END terminates every text and also serves as the context for its first word.
UNKNOWN, END, FIRST_WORD = 0, 1, 2


@dataclass(frozen=True)
class Frequencies:
    """Occurrence counts by id, stored as a step function. N tokens have at most sqrt(2N) distinct counts."""

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-0.5 smoothing over all word types and the unknown word."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))


@dataclass(frozen=True)
class WordIds:
    """A corpus vocabulary. ``table`` has one row per ``word``, with its ``hash``, ``count`` and ``id``."""

    table: DataFrame
    frequencies: Frequencies

    @classmethod
    def fit(cls, docs: DataFrame) -> WordIds:
        num_texts, total_bytes = docs.selectExpr(
            "count(*)", "coalesce(sum(octet_length(text)), 0)"
        ).first()
        count_words = partial(_count_words, total_bytes // BLOCK_BYTES + 1)
        partial_counts = docs.select("text").mapInArrow(
            count_words, message_schema(word="binary", count="int")
        )
        totals = materialize(
            apply_per_recipient(
                partial_counts,
                _sum_word_counts,
                "hash bigint, word binary, count bigint",
            )
        )
        ranked = with_exclusive_cumsum(
            totals, "id", lit(1), [], [desc("count"), "word"], large=True
        )
        table = materialize(ranked.withColumn("id", col("id") + FIRST_WORD))

        histogram = (
            table.groupBy("count")
            .agg(F.min("id").alias("id"), count("*").alias("words"))
            .toArrow()
            .sort_by("id")
        )
        counts, first_ids, words_per_count = map(numbers, histogram.columns)
        frequencies = Frequencies(
            np.append([UNKNOWN, END], first_ids),
            np.append([0, num_texts], counts),
            tokens=int(counts @ words_per_count) + num_texts,
            types=int(words_per_count.sum()) + bool(num_texts),
        )
        return cls(table, frequencies)

    def encode(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Replace ``text`` with varint-encoded ``word_ids`` terminated by ``END``, and materialize the result."""
        blocks = DocumentBlocks.of(docs, block_bytes)
        requests = blocks.send(
            partial(_build_id_requests, blocks.count), message_schema(word="binary")
        )
        shards = self.table.select(
            pmod("hash", lit(blocks.count)).alias("shard"), "word", "id"
        ).groupBy("shard")
        ids = (
            requests.groupBy("recipient")
            .cogroup(shards)
            .applyInArrow(_look_up_ids, message_schema(id="bigint"))
        )
        return materialize(
            blocks.annotate(
                ids, partial(_encode_word_ids, blocks.count), "word_ids binary"
            ).drop("text")
        )


def _build_vocabulary(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, their hashes, each token's index into them, and each text's token offset.

    Within a batch of a few megabytes, words are compared by 64-bit hash; across the corpus, by their exact bytes.
    """
    raw = ByteBatch.of(lower_ascii(texts), ending=b" ")
    is_whitespace = is_space(raw.data)
    starts, ends = (
        np.flatnonzero(is_whitespace != np.roll(is_whitespace, 1)).reshape(-1, 2).T
    )
    offsets = np.searchsorted(starts, raw.offsets)

    def hash_words(text_slice: slice) -> np.ndarray:
        base = raw.offsets[text_slice.start]
        word_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
        return span_hashes(
            raw.data[base : raw.offsets[text_slice.stop]],
            starts[word_slice] - base,
            ends[word_slice] - base,
        )

    codes, hashes = pd.factorize(
        np.concatenate([*map(hash_words, iter_text_slices(texts))]).view(np.int64),
        size_hint=1,
    )
    is_first_occurrence = run_start_mask(np.maximum.accumulate(codes))
    starts, lengths = (
        starts[is_first_occurrence],
        ends[is_first_occurrence] - starts[is_first_occurrence],
    )
    return (
        to_binary_array(
            lengths_to_offsets(lengths), raw.data[concat_ranges(starts, lengths)]
        ),
        hashes,
        codes,
        offsets,
    )


def _count_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], BLOCK_BYTES):
            words, hashes, codes, _ = _build_vocabulary(batch["text"][text_slice])
            yield from pack(
                hashes % shards,
                0,
                word=words,
                count=np.bincount(codes).astype(np.int32),
            ).to_batches()


def _sum_word_counts(shard: int, counted: pa.Table) -> pa.Table:
    words, codes = factorize(unpack(counted, "word"))
    counts = np.bincount(codes, numbers(unpack(counted, "count"))).astype(np.int64)
    raw = ByteBatch.of(words)
    hashes = span_hashes(raw.data, raw.offsets[:-1], raw.offsets[1:]).view(np.int64)
    return pa.table({"hash": hashes, "word": words, "count": counts})


def _build_id_requests(shards: int, block: int, rows: pa.Table) -> pa.Table:
    words, hashes, _, _ = _build_vocabulary(rows["text"])
    return pack(hashes % shards, block, word=words)


def _look_up_ids(
    key: tuple[pa.Scalar], questions: pa.Table, known: pa.Table
) -> pa.Table:
    ids = whole(known["id"]).take(
        pc.index_in(unpack(questions, "word"), whole(known["word"]))
    )
    return pack(senders(questions, "word"), key[0].as_py(), id=ids.fill_null(UNKNOWN))


def _encode_word_ids(
    shards: int, rows: pa.Table, replies: pa.Table
) -> dict[str, pa.Array]:
    _, hashes, codes, offsets = _build_vocabulary(rows["text"])
    ids = restore_request_order(
        hashes % shards, numbers(unpack(replies.sort_by("sender"), "id"))
    )[codes]
    return {
        "word_ids": to_varints(
            np.insert(ids, offsets[1:], END), offsets + np.arange(len(offsets))
        )
    }
