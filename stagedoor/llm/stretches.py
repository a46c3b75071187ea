"""Co-locate identical windows from different documents in one task without shuffling every window.

A window is a fixed number of consecutive units (bytes or words). Its *anchor*, or minimizer, is the
shorter n-gram inside it with the smallest hash (winnowing; Schleimer et al., SIGMOD 2003), so identical
windows have the same anchor. Consecutive windows that share an anchor form a *stretch*. A corpus-wide
count finds the anchors that occur more than once; only their stretches can contain a duplicate, and
those are shuffled to their anchor's shard. Hashes only route text and never decide equality, so
collisions cannot change the result.

Two measures limit shard skew. Stretches are deduplicated within each block before the shuffle. An
anchor that occurs in many distinct stretches is *hot* (flagged in the ``crowded`` column): its windows
are partitioned individually, each by its own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagedoor.llm import arrays
from stagedoor.llm.arrays import (
    factorize,
    group_minimum,
    mix64,
    numbers,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_runs,
)
from stagedoor.llm.blocks import DocumentBlocks, materialize
from stagedoor.llm.parcels import (
    apply_per_recipient,
    pack,
    message_schema,
    senders,
    unpack,
)
from stagedoor.llm.texts import ByteBatch, TokenizedBatch, iter_text_slices

# Shorter n-grams recur by chance; longer ones produce shorter stretches, which overlap more.
GRAM_LENGTH_RATIO = 0.56
# An anchor is hot when its stretches have more than this many of the 256 possible one-byte tags.
HOT_ANCHOR_TAG_THRESHOLD = 48
# Sentinel that sorts null ids after all other ids.
MISSING_ID = np.iinfo(np.int64).max
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# An anchor is packed into one signed 64-bit integer: its shard id, 32 more bits of its hash, and a tag.
_MAX_SHARDS = 1 << 23

SplitFunction = Callable[[pa.Table], tuple[pa.Table, pa.Table]]


@dataclass(frozen=True)
class Passages:
    """Runs of windows within received stretches, each with the smallest id of a document containing its windows."""

    stretch: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    first_id: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units, partitioned across ``shards`` tasks."""

    units: type[ByteBatch] | type[TokenizedBatch]
    length: int
    shards: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window needs a length of at least 1")

    def census(self, blocks: DocumentBlocks) -> DataFrame:
        """Return messages telling each block which of its anchors recur in the corpus and which are hot."""
        anchors_df = blocks.send(
            self._report_anchors, message_schema(anchor="int", tag="tinyint")
        )
        return materialize(
            apply_per_recipient(
                anchors_df,
                _find_recurring_anchors,
                message_schema(anchor="int", crowded="boolean"),
            )
        )

    def candidates(
        self,
        rows: pa.Table,
        recurring_anchors: pa.Table,
        split_fn: SplitFunction | None = None,
    ) -> tuple[pa.Table, pa.Table]:
        """Split a block's candidate stretches into those to shuffle and their duplicates in its later documents.

        Both tables have ``text``, the ``key`` shared by identical windows, ``start`` and ``end`` unit offsets
        within the block, ``doc_id``, and ``last_id`` (the largest id in the block with the same text).
        Pass ``split_fn`` to override which stretches are kept and what is returned for the rest.
        """
        split_fn = split_fn or _split_duplicates
        stretches, duplicates = split_fn(
            pa.concat_tables(self._recurring_stretches(rows, recurring_anchors))
        )
        is_hot = numbers(stretches["crowded"])
        windows, window_duplicates = split_fn(
            pa.concat_tables(self._single_windows(stretches.filter(is_hot)))
        )
        return pa.concat_tables([stretches.filter(~is_hot), windows]), pa.concat_tables(
            [duplicates, window_duplicates]
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(min(self.shards, _MAX_SHARDS)) >> 32).astype(
            np.int64
        )

    def starts_in(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stretch index and start position of every window in the stretches delimited by ``offsets``."""
        counts = np.diff(offsets) - self.length + 1
        return owners(counts), concat_ranges(offsets[:-1], counts)

    def passages(
        self,
        texts: pa.Array,
        doc_ids: np.ndarray,
        cutoff_ids: np.ndarray,
        encode_windows: Callable[
            [ByteBatch | TokenizedBatch, np.ndarray, np.ndarray], np.ndarray
        ],
    ) -> Passages:
        """Find the parts of a shard's stretches that occur in a document with an id below the stretch's cutoff id.

        ``encode_windows`` receives the distinct texts, an input row index for each, and their window
        starts. It must return small integer codes that are equal if and only if the windows are equal.
        """
        unique_texts, text_codes = factorize(texts)
        units = self.units.of(unique_texts)
        text_idx, starts = self.starts_in(units.offsets)
        window_codes = encode_windows(
            units, group_minimum(text_codes, np.arange(len(text_codes))), starts
        )
        first_ids = group_minimum(
            window_codes, group_minimum(text_codes, doc_ids)[text_idx]
        )[window_codes]

        run_starts, run_lengths = find_runs(text_idx, first_ids)
        first_run, run_counts = (
            values[text_codes] for values in find_runs(text_idx[run_starts])
        )
        stretch_idx = owners(run_counts)
        run_idx = concat_ranges(first_run, run_counts)
        occurs_earlier = first_ids[run_starts[run_idx]] < cutoff_ids[stretch_idx]
        stretch_idx = stretch_idx[occurs_earlier]
        run_idx = run_idx[occurs_earlier]
        window_idx = run_starts[run_idx]
        offset = starts[window_idx] - units.offsets[text_idx[window_idx]]
        return Passages(
            stretch_idx,
            offset,
            run_lengths[run_idx] + self.length - 1,
            first_ids[window_idx],
        )

    def _stretches(self, units: ByteBatch | TokenizedBatch) -> tuple[np.ndarray, ...]:
        """Return each stretch's text index, start, end, key and content hash."""
        gram_length = round(GRAM_LENGTH_RATIO * self.length)
        grams_per_window = self.length - gram_length + 1
        hashes = units.gram_hashes(gram_length)
        anchors = _sliding_minimum(hashes, grams_per_window)

        # Runs also break where windows begin to cross the end of a text, and where the next text begins.
        is_run_start = arrays.run_start_mask(anchors)
        boundaries = np.concatenate([units.offsets, units.offsets - self.length + 1])
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        # Split runs longer than grams_per_window, which only occur in periodic text.
        starts, counts = arrays.runs_from_mask(is_run_start)
        is_periodic = counts > grams_per_window
        if is_periodic.any():
            split_counts = (counts[is_periodic] - 1) // grams_per_window
            is_run_start[
                np.repeat(starts[is_periodic], split_counts)
                + concat_ranges(1, split_counts) * grams_per_window
            ] = True
            starts, counts = arrays.runs_from_mask(is_run_start)

        text_idx = owners(np.diff(np.searchsorted(starts, units.offsets)))
        in_bounds = starts + self.length <= units.offsets[text_idx + 1]
        text_idx, starts, ends = (
            text_idx[in_bounds],
            starts[in_bounds],
            (starts + counts)[in_bounds] + self.length - 1,
        )
        prefix_sums = np.cumsum(hashes)
        return (
            text_idx,
            starts,
            ends,
            mix64(anchors[starts]),
            prefix_sums[ends - gram_length] - prefix_sums[starts] + hashes[starts],
        )

    def _anchor_numbers(self, keys: np.ndarray) -> np.ndarray:
        return self.shard_of(keys) << 32 | keys.astype(np.uint32)

    def _report_anchors(self, block: int, rows: pa.Table) -> pa.Table:
        tagged = []
        for batch in iter_text_slices(rows["text"]):
            *_, keys, content_hashes = self._stretches(
                self.units.of(rows["text"][batch])
            )
            tagged.append(
                self._anchor_numbers(keys) << 8
                | (content_hashes >> 56).astype(np.uint8)
            )
        tagged = np.sort(np.concatenate(tagged))
        # Keep at most two copies of each tagged anchor, which is enough to detect that it recurs.
        tagged = np.concatenate([tagged[:2], tagged[2:][tagged[2:] != tagged[:-2]]])
        return pack(
            tagged >> 40,
            block,
            anchor=(tagged >> 8).astype(np.int32),
            tag=tagged.astype(np.int8),
        )

    def _recurring_stretches(
        self, rows: pa.Table, recurring_anchors: pa.Table
    ) -> Iterator[pa.Table]:
        anchor_ids = senders(recurring_anchors, "anchor") << 32 | numbers(
            unpack(recurring_anchors, "anchor")
        ).view(np.uint32)
        order = np.argsort(anchor_ids)
        anchor_ids = anchor_ids[order]
        is_hot = numbers(unpack(recurring_anchors, "crowded"))[order]
        doc_ids, base = sortable_doc_ids(rows), 0
        for batch in iter_text_slices(rows["text"]):
            units = self.units.of(rows["text"][batch])
            text_idx, starts, ends, keys, _ = self._stretches(units)
            match_idx = arrays.find(anchor_ids, self._anchor_numbers(keys))
            text_idx, starts, ends, keys, match_idx = (
                values[match_idx >= 0]
                for values in (text_idx, starts, ends, keys, match_idx)
            )
            stretch_doc_ids = doc_ids[batch][text_idx]
            yield _table(
                units.cut(starts, ends),
                keys,
                base + starts,
                base + ends,
                stretch_doc_ids,
                stretch_doc_ids,
                is_hot[match_idx],
            )
            base += units.offsets[-1]

    def _single_windows(self, stretches: pa.Table) -> Iterator[pa.Table]:
        for batch in iter_text_slices(stretches["text"]):
            units = self.units.of(stretches["text"][batch])
            stretch_idx, starts = self.starts_in(units.offsets)
            stretch_starts, *other_columns = (
                numbers(stretches[name][batch])[stretch_idx]
                for name in ("start", "doc_id", "last_id", "crowded")
            )
            positions = stretch_starts + starts - units.offsets[stretch_idx]
            keys = mix64(units.gram_hashes(self.length)[starts])
            yield _table(
                units.cut(starts, starts + self.length),
                keys,
                positions,
                positions + self.length,
                *other_columns,
            )


def sortable_doc_ids(rows: pa.Table) -> np.ndarray:
    return numbers(rows["doc_id"].cast(pa.int64()).fill_null(MISSING_ID))


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Group a block's sorted spans by text, returning each text's spans (relative to its start) and their total length."""
    bounds = np.searchsorted(starts, offsets)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return arrays.to_list_array(bounds, spans), arrays.segment_sums(
        ends - starts, bounds
    )


def _table(*columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(
        list(columns),
        names=["text", "key", "start", "end", "doc_id", "last_id", "crowded"],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_recurring_anchors(shard: int, reports: pa.Table) -> pa.Table:
    anchors = numbers(unpack(reports, "anchor"))
    blocks = senders(reports, "anchor")
    tagged = np.sort(
        anchors.astype(np.int64) << 8 | numbers(unpack(reports, "tag")).view(np.uint8)
    )
    starts, counts = find_runs(tagged >> 8)
    distinct_tag_counts = arrays.segment_sums(
        arrays.run_start_mask(tagged), lengths_to_offsets(counts)
    )[counts > 1]
    match_idx = arrays.find(tagged[starts[counts > 1]] >> 8, anchors)
    should_emit = (match_idx >= 0) & arrays.run_start_mask(anchors, blocks)
    return pack(
        blocks[should_emit],
        shard,
        anchor=anchors[should_emit],
        crowded=distinct_tag_counts[match_idx[should_emit]] > HOT_ANCHOR_TAG_THRESHOLD,
    )


def _split_duplicates(stretches: pa.Table) -> tuple[pa.Table, pa.Table]:
    _, text_codes = factorize(stretches["text"])
    doc_ids = numbers(stretches["doc_id"])
    has_min_id = doc_ids == group_minimum(text_codes, doc_ids)[text_codes]
    last_ids = ~group_minimum(text_codes, ~numbers(stretches["last_id"]))[text_codes]
    stretches = stretches.set_column(
        stretches.schema.get_field_index("last_id"), "last_id", pa.array(last_ids)
    )
    return stretches.filter(has_min_id), stretches.filter(~has_min_id)
