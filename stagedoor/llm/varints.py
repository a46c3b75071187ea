"""Varint encoding for lists of non-negative integers below 2**56: seven bits per byte, high bit set on the last."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stagedoor.llm.arrays import to_binary_array, lengths_to_offsets
from stagedoor.llm.texts import ByteBatch


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list delimited by ``offsets`` as one byte string."""
    max_width = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    values = values.astype(np.uint32 if max_width <= 4 else np.uint64)
    extra_bytes = np.zeros(len(values), np.uint8)
    for byte_index in range(1, max_width):
        extra_bytes += values >= 1 << 7 * byte_index
    bounds = lengths_to_offsets(extra_bytes + 1)
    data = np.zeros(bounds[-1] + max_width, np.uint8)
    # Write high-order bytes first, so bytes written past the end of a short value are overwritten by later values.
    for byte_index in reversed(range(max_width)):
        data[byte_index:][bounds[:-1]] = (values >> 7 * byte_index).astype(
            np.uint8
        ) & 127
    data[bounds[1:] - 1] |= 128
    return to_binary_array(bounds[offsets], data)


def from_varints(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the byte strings into a flat integer array and each list's offset into it."""
    raw = ByteBatch.of(encoded)
    positions = np.flatnonzero(raw.data >= 128)
    offsets = np.searchsorted(positions, raw.offsets)
    values = (raw.data[positions] & 127).astype(np.int64)
    pending = np.flatnonzero(raw.data[positions - 1] < 128)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | raw.data[positions]
        unfinished = np.flatnonzero(raw.data[positions - 1] < 128)
        pending = pending[unfinished]
        positions = positions[unfinished] - 1
    return values, offsets
