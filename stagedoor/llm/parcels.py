"""Batched shuffle messages: all values from one task to one recipient, packed into a single row of arrays.

Per-row overhead dominates a shuffle of billions of small keys. Batching avoids that overhead, and
when there are so many recipients that each gets one value, messages degrade to ordinary rows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from stagedoor.llm.arrays import (
    to_binary_array,
    to_spark_array,
    to_list_array,
    numbers,
    lengths_to_offsets,
    find_runs,
    whole,
)
from stagedoor.llm.texts import ByteBatch

TEXT_FIELDS = {"size": "int", "frame": "binary"}


def message_schema(**fields: str) -> str:
    """Return the DDL schema for messages with array fields of the given names and element types."""
    return ", ".join(
        [
            "recipient bigint, sender bigint",
            *(f"{name} array<{dtype}>" for name, dtype in fields.items()),
        ]
    )


def pack(
    recipients: np.ndarray, sender: int, **fields: np.ndarray | pa.Array
) -> pa.Table:
    """Group values into one message per recipient, preserving their order."""
    order = _argsort_by_recipient(recipients)
    recipients = recipients[order].astype(np.int64)
    starts, _ = find_runs(recipients)
    offsets = np.append(starts, len(order))
    arrays = {
        name: to_list_array(offsets, to_spark_array(values.take(order)))
        for name, values in fields.items()
    }
    return pa.table(
        {
            "recipient": recipients[starts],
            "sender": np.full(len(starts), sender, np.int64),
            **arrays,
        }
    )


def unpack(messages: pa.Table, field: str) -> pa.Array:
    """Concatenate the values of ``field`` across all messages."""
    return whole(pc.list_flatten(messages[field]))


def pack_texts(
    recipients: np.ndarray,
    sender: int,
    texts: pa.Array,
    **fields: np.ndarray | pa.Array,
) -> pa.Table:
    """Like ``pack``, but also store one text per value in the ``TEXT_FIELDS`` columns.

    Each message's texts are compressed together, which halves their size compared with the fast shuffle codec.
    """
    raw = ByteBatch.of(texts.take(_argsort_by_recipient(recipients)))
    messages = pack(
        recipients, sender, size=pc.binary_length(texts).cast(pa.int32()), **fields
    )
    byte_offsets = raw.offsets[numbers(whole(messages["size"]).offsets)].tolist()
    compress = zstandard.ZstdCompressor(level=1).compress
    frames = pa.array(
        [compress(raw.data[start:end]) for start, end in pairwise(byte_offsets)],
        pa.binary(),
    )
    return messages.append_column(
        "frame", to_list_array(np.arange(len(frames) + 1), frames)
    )


def unpack_texts(messages: pa.Table) -> pa.Array:
    data = b"".join(
        map(
            zstandard.ZstdDecompressor().decompress,
            unpack(messages, "frame").to_pylist(),
        )
    )
    return to_binary_array(
        lengths_to_offsets(numbers(unpack(messages, "size"))),
        np.frombuffer(data, np.uint8),
    )


def senders(messages: pa.Table, field: str) -> np.ndarray:
    """Return the sender of each value returned by ``unpack``."""
    return np.repeat(
        numbers(messages["sender"]),
        numbers(pc.list_value_length(messages[field]).fill_null(0)),
    )


def restore_request_order(recipients: np.ndarray, replies: np.ndarray) -> np.ndarray:
    """Reorder replies to match the requests sent to ``recipients``. Expects one reply per request, sorted by sender."""
    reordered = np.empty_like(replies)
    reordered[_argsort_by_recipient(recipients)] = replies
    return reordered


def apply_per_recipient(
    messages: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``func`` with each recipient's id and messages."""
    return messages.groupBy("recipient").applyInArrow(
        lambda key, group: func(key[0].as_py(), group), schema
    )


def _argsort_by_recipient(recipients: np.ndarray) -> np.ndarray:
    return np.argsort(
        recipients.astype(np.min_scalar_type(recipients.max(initial=0))), kind="stable"
    )
