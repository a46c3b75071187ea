"""An n-gram trie whose levels are Elias-Fano sequences (Pibiri and Venturini, SIGIR 2017).

Each level lists the children of every node in the previous level, in order. Its *pointers* are the offsets
where each node's children begin. Its *words* are turned into one monotone sequence by adding the
preceding value to each node's children. Both are read in place from a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs

from stagedoor.llm.arrays import to_binary_array, run_start_mask, lengths_to_offsets
from stagedoor.storage.task_files import resolve_uri

_HEADER_BYTES = 16
# Number of n-grams per lookup batch, chosen to keep the working arrays in the CPU cache.
_SEARCH_ROWS = 8192


class EliasFano:
    """A non-decreasing sequence. The low bits of each value are bit-packed, and the high bits are unary-coded gaps."""

    def __init__(self, encoded: np.ndarray) -> None:
        self._low_bits, low_bytes = encoded[:_HEADER_BYTES].view("<i8").tolist()
        self._lower = encoded[_HEADER_BYTES : _HEADER_BYTES + low_bytes].view("<u8")
        self._upper = encoded[_HEADER_BYTES + low_bytes :]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, non-decreasing sequence of integers in [0, 2**56) as bytes."""
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        index = np.arange(len(values))
        upper = np.zeros((values[-1] >> low_bits) + len(values) + 1, bool)
        upper[(values >> low_bits) + index] = True

        low_values = (values & (1 << low_bits) - 1).view(np.uint64)
        word_index = index * low_bits >> 6
        shift = (index * low_bits & 63).view(np.uint64)
        first_in_word = np.flatnonzero(run_start_mask(word_index))
        last_in_word = np.append(first_in_word[1:], len(values)) - 1
        lower = np.zeros(len(first_in_word) + 2, "<u8")
        lower[:-2] = np.bitwise_or.reduceat(low_values << shift, first_in_word)
        lower[1:-1] |= low_values[last_in_word] >> 64 - shift[last_in_word]
        header = np.array([low_bits, lower.nbytes], "<i8")
        return np.concatenate(
            [header.view(np.uint8), lower.view(np.uint8), np.packbits(upper)]
        )

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self._ones[index] - index << self._low_bits | self._lows(index)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        bucket = targets >> self._low_bits
        low, high = (
            self._bucket_starts.take(bucket + offset, mode="clip") for offset in (0, 1)
        )
        active_rows = np.flatnonzero(low < high)
        target_lows = targets[active_rows] & (1 << self._low_bits) - 1
        high = high[active_rows]
        start = low[active_rows]
        while len(active_rows):
            middle = start + high >> 1
            is_below = self._lows(middle) < target_lows
            start = np.where(is_below, middle + 1, start)
            high = np.where(is_below, high, middle)
            low[active_rows] = start
            pending = np.flatnonzero(start < high)
            active_rows = active_rows[pending]
            target_lows = target_lows[pending]
            start = start[pending]
            high = high[pending]
        return low

    def _lows(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._low_bits
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        low_values = (
            self._lower.take(word_index) >> shift
            | self._lower[1:].take(word_index) << 64 - shift
        )
        return low_values.view(np.int64) & (1 << self._low_bits) - 1

    # Queries come in large batches, so both select indexes are built by scanning the high bits rather than persisted.
    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._upper).view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zeros = np.flatnonzero(np.unpackbits(~self._upper).view(bool))
        return np.append(0, zeros - np.arange(len(zeros)))


@dataclass(frozen=True)
class NgramTrie:
    """A trie stored as named byte arrays: each level's pointers and words, plus optional payloads of one byte per node."""

    arrays: Mapping[str, np.ndarray]

    @classmethod
    def build(cls, ngrams: Sequence[np.ndarray], **payloads: np.ndarray) -> NgramTrie:
        """Build a trie from one or more distinct n-grams in ascending order, given as one array per word position."""
        arrays = dict(payloads)
        parent_mask = np.arange(len(ngrams[0])) == 0
        for depth, words in enumerate(ngrams):
            node_mask = parent_mask | run_start_mask(words)
            pointers = np.flatnonzero(np.append(parent_mask[node_mask], True))
            deltas = words[node_mask] + 1
            bases = lengths_to_offsets(deltas[pointers[1:] - 1])[:-1]
            arrays[f"pointers_{depth}"] = EliasFano.encode(pointers)
            arrays[f"words_{depth}"] = EliasFano.encode(
                np.append(0, deltas + np.repeat(bases, np.diff(pointers)))
            )
            parent_mask = node_mask
        return cls(arrays)

    @classmethod
    def open(cls, path: str) -> NgramTrie:
        """Memory-map a saved trie, or read it into memory if it is not on a locally mounted file system."""
        filesystem, location = resolve_uri(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(location)
            if is_local
            else filesystem.open_input_file(location)
        ) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        return cls(
            {
                name: np.frombuffer(batch[name].buffers()[2], np.uint8)
                for name in batch.schema.names
            }
        )

    def save(self, path: str) -> None:
        batch = pa.record_batch(
            {
                name: to_binary_array(lengths_to_offsets([len(data)]), data)
                for name, data in self.arrays.items()
            }
        )
        filesystem, location = resolve_uri(path)
        with filesystem.open_output_stream(location) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)

    def find(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the node index of each n-gram at each level, or -1 where there is no match."""
        matches = np.full((len(ngrams), len(ngrams[0])), -1)
        for depth, query_words in enumerate(ngrams):
            pointers, words = (
                EliasFano(self.arrays[f"{name}_{depth}"])
                for name in ("pointers", "words")
            )
            active_rows = (
                np.flatnonzero(matches[depth - 1] >= 0)
                if depth
                else np.arange(len(query_words))
            )
            for rows in np.split(
                active_rows, range(_SEARCH_ROWS, len(active_rows), _SEARCH_ROWS)
            ):
                parents = (
                    matches[depth - 1].take(rows) if depth else np.zeros(1, np.int64)
                )
                # The word sequence has a leading 0, so a node's pointer indexes the value just before its children.
                targets = words[pointers[parents]] + query_words[rows] + 1
                positions = np.minimum(words.successor(targets), pointers[parents + 1])
                matches[depth, rows] = np.where(
                    words[positions] == targets, positions - 1, -1
                )
        return matches
