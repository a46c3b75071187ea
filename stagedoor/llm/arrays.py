"""NumPy and Arrow helpers for ragged arrays: variable-length lists stored as one flat array with offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for values in columns:
        mask[1:] |= values[1:] != values[:-1]
    return mask


def runs_from_mask(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run, given a mask of run starts."""
    bounds = np.append(np.flatnonzero(mask), len(mask))
    return bounds[:-1], bounds[1:] - bounds[:-1]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal rows."""
    return runs_from_mask(run_start_mask(*columns))


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_keys`` using binary search, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == queries, indices, -1)


def group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum integer value in each group. Group ids are zero-based."""
    minimums = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent half-open spans. Spans that only touch at a boundary are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = run_start_mask(np.searchsorted(boundaries, starts, "right"))
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    run_starts, run_lengths = runs_from_mask(is_run_start)
    return starts[run_starts], max_ends[run_starts + run_lengths - 1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch whole items into consecutive slices of about ``limit`` total size. Empty input yields one empty slice."""
    starts, lengths = (
        find_runs(lengths_to_offsets(sizes)[:-1] // limit) if len(sizes) else ([0], [0])
    )
    return (
        slice(int(start), int(start + length)) for start, length in zip(starts, lengths)
    )


def whole(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def numbers(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return whole(values).to_numpy(zero_copy_only=False)


def to_spark_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert values to an Arrow array of the type that Spark expects."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return values.cast(pa.binary()) if values.type == pa.large_binary() else values


def factorize(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each row's index into them."""
    encoded = whole(values).dictionary_encode()
    return encoded.dictionary, numbers(encoded.indices).astype(np.int64)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Wrap the bytes between consecutive offsets in a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the bytes of each span into an Arrow binary array. Spans may overlap."""
    spans = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return to_binary_array(lengths_to_offsets(ends - starts), numbers(spans.flatten()))
