"""Flat byte and word representations of a batch of texts. Null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from stagedoor.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    cut,
    mix64,
    numbers,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    whole,
)

Model = TypeVar("Model")

# Texts are processed in slices of about this size to bound the memory used by a task's temporary arrays.
SLICE_BYTES = 1 << 18

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    return slice_by_size(numbers(pc.binary_length(texts).fill_null(0)) + 1, limit)


def map_text_slices(
    texts: pa.Array, func: Callable[[pa.Array], pa.Array], limit: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``func`` one slice at a time and return one result per text."""
    return pa.concat_arrays(
        [func(texts[text_slice]) for text_slice in iter_text_slices(texts, limit)]
    )


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size and return a function that loads it inside a task."""
    # Pickle by value so that executors do not need this package installed.
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(broadcast.value)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty but can be arbitrarily long."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_indices = concat_ranges(0, chunk_counts)
    bounds = lengths_to_offsets(chunk_counts)
    chunks = sliding_uint64(data)[
        np.repeat(starts, chunk_counts) + (chunk_indices << 3)
    ]
    chunks[bounds[1:] - 1] &= _LOW_BYTE_MASKS[lengths - ((chunk_counts - 1) << 3)]
    chunks = mix64(chunks + chunk_indices.view(np.uint64) * GOLDEN_RATIO_64)
    return mix64(np.add.reduceat(chunks, bounds[:-1]) + lengths.view(np.uint64))


def sequence_hashes(hashes: np.ndarray, offsets: list[int], count: int) -> np.ndarray:
    """Combine the hashes at the given relative ``offsets`` from each of the first ``count`` positions."""
    combined = np.zeros(max(count, 0), np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + len(combined)]
        combined *= GOLDEN_RATIO_64
    return combined


@dataclass(frozen=True)
class ByteBatch:
    """A batch of texts in one byte buffer, where text ``t`` is ``data[offsets[t]:offsets[t + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, ending: bytes = b"") -> ByteBatch:
        """Build a batch from the UTF-8 bytes of the texts, appending ``ending`` to each."""
        texts = whole(texts).cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        if ending:
            texts = pc.binary_join_element_wise(
                texts, pa.scalar(b"", texts.type), pa.scalar(ending, texts.type)
            )
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` bytes, including those that cross text boundaries."""
        chunk_hashes = mix64(
            sliding_uint64(self.data) & _LOW_BYTE_MASKS[min(length, 8)]
        )
        return sequence_hashes(
            chunk_hashes,
            [*range(0, length - 8, 8), max(length - 8, 0)],
            len(self.data) - length + 1,
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return cut(self.data, starts, ends)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given spans removed. Spans must be sorted, disjoint, and each within one text."""
        remaining = ByteBatch.of(
            self.cut(np.append(0, ends), np.append(starts, len(self.data)))
        )
        removed_bytes = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return to_binary_array(self.offsets - removed_bytes, remaining.data)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of whitespace-tokenized texts, where text ``t`` contains words ``offsets[t]:offsets[t + 1]``.

    ``data[bounds[w]:bounds[w + 1]]`` is word ``w`` with a single trailing space. ``origins[w]`` is
    the word's byte offset in the concatenated original texts.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedBatch:
        raw = ByteBatch.of(texts, ending=b" ")
        is_whitespace = is_space(raw.data)
        follows_whitespace = np.roll(is_whitespace, 1)
        transitions = np.flatnonzero(is_whitespace != follows_whitespace)
        starts, ends = transitions[::2], transitions[1::2]
        data = raw.data[~(is_whitespace & follows_whitespace)]
        bounds = lengths_to_offsets(ends - starts + 1)
        data[bounds[1:] - 1] = SPACE
        offsets = np.searchsorted(starts, raw.offsets)
        return cls(
            data,
            bounds,
            offsets,
            starts - np.repeat(np.arange(len(texts)), np.diff(offsets)),
        )

    def spellings(self) -> pa.Array:
        """Return each word with its trailing space."""
        return to_binary_array(self.bounds, self.data)

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
        hashes = span_hashes(self.data, self.bounds[:-1], self.bounds[1:] - 1)
        return sequence_hashes(hashes, list(range(length)), len(hashes) - length + 1)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return cut(self.data, self.bounds[starts], self.bounds[ends])


def lower_ascii(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the texts as bytes with ASCII letters lowercased."""
    raw = ByteBatch.of(texts)
    is_upper = (raw.data >= ord("A")) & (raw.data <= ord("Z"))
    return to_binary_array(raw.offsets, raw.data | is_upper.view(np.uint8) << 5)
