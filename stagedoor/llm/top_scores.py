"""Top-k document retrieval within one index segment, using hybrid evaluation (Fontoura et al., VLDB 2011).

A query's short posting lists are scored term-at-a-time. The accumulators form an extra posting list, whose
maximum score is its upper bound and whose k-th largest is the initial threshold. That list and the long lists
are traversed document-at-a-time, skipping documents whose upper bounds cannot reach the threshold
(WAND; Broder et al., CIKM 2003). Traversal is vectorized across queries, with one cursor matrix row per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stagedoor.llm.arrays import (
    lengths_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    find_runs,
)

# A posting list is short if it contains at most this fraction of the segment's documents.
SHORT_LIST_FRACTION = 1 / 16
# Approximate limit per query batch on the number of postings to accumulate and cursors to advance.
_MAX_WORK_PER_TRAVERSAL = 1 << 20

# Parallel arrays: query id, segment-local document id, and the document's score for that query.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
_NO_HITS = (np.zeros(0, np.int64),) * 3


@dataclass(frozen=True)
class PostingLists:
    """Flat posting lists. List ``n`` spans ``offsets[n]:offsets[n + 1]``, with ascending ``places`` < ``documents``."""

    offsets: np.ndarray
    places: np.ndarray
    scores: np.ndarray
    documents: int

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, list_ids: np.ndarray) -> PostingLists:
        sizes = self.sizes[list_ids]
        indices = concat_ranges(self.offsets[list_ids], sizes)
        return PostingLists(
            lengths_to_offsets(sizes),
            self.places[indices],
            self.scores[indices],
            self.documents,
        )


def find_top_documents(
    index: PostingLists,
    query_ids: np.ndarray,
    list_ids: np.ndarray,
    top: int,
    short_fraction: float = SHORT_LIST_FRACTION,
) -> Hits:
    """Return each query's ``top`` documents with a positive total score, breaking ties by earliest segment position.

    ``query_ids`` must be ascending. Each entry of ``list_ids`` is a posting list of the corresponding query.
    """
    is_short = index.sizes[list_ids] <= short_fraction * index.documents
    query_starts, term_counts = find_runs(query_ids)
    costs = (
        np.bincount(owners(term_counts), np.where(is_short, index.sizes[list_ids], 0))
        + 2 * term_counts
        + top
    )
    # Bucket queries by term count so that a very long query does not add padding to the others' matrix rows.
    size_buckets = np.ceil(np.log2(np.maximum(term_counts, 64)))
    hits = [_NO_HITS]
    for bucket in (
        np.flatnonzero(size_buckets == value) for value in np.unique(size_buckets)
    ):
        for batch in (
            bucket[part]
            for part in slice_by_size(
                costs[bucket].astype(np.int64), _MAX_WORK_PER_TRAVERSAL
            )
        ):
            entries = concat_ranges(query_starts[batch], term_counts[batch])
            candidates = iter_scored_documents(
                index,
                owners(term_counts[batch]),
                list_ids[entries],
                is_short[entries],
                top,
            )
            query_rows, doc_ids, scores = _select_top_hits(candidates, top)
            hits.append((query_ids[query_starts[batch]][query_rows], doc_ids, scores))
    return _concat_hits(hits)


def iter_scored_documents(
    index: PostingLists,
    query_rows: np.ndarray,
    list_ids: np.ndarray,
    is_short: np.ndarray,
    top: int,
) -> Iterator[Hits]:
    """Yield, at each step, every active query's next unpruned document and its full score. Queries are 0-indexed."""
    rows = np.arange(query_rows[-1] + 1)
    num_docs = index.documents
    accumulators = _build_accumulators(
        index.take(list_ids[is_short]), query_rows[is_short], len(rows)
    )
    long_lists, long_indices = np.unique(list_ids[~is_short], return_inverse=True)
    keys, scores, starts = _concat_posting_lists(accumulators, index.take(long_lists))

    # Column 0 holds each query's accumulator list. Padding cells point to the trailing empty list.
    long_counts = np.bincount(query_rows[~is_short], minlength=len(rows))
    list_matrix = np.full((len(rows), long_counts.max() + 1), len(starts) - 1)
    (
        list_matrix[:, 0],
        list_matrix[query_rows[~is_short], concat_ranges(1, long_counts)],
    ) = (rows, len(rows) + long_indices)
    cursors = starts[list_matrix]
    bounds = np.maximum.reduceat(scores, starts)[list_matrix]
    bases = list_matrix * (num_docs + 1)
    # At least ``top`` documents will reach the k-th largest accumulator, so anything below it can be pruned.
    top_scores = np.repeat(
        np.maximum(_kth_largest(accumulators, top) - 1, 0)[:, None], top, axis=1
    )

    while len(rows):
        row_indices = np.arange(len(rows))
        current_docs = keys[cursors] - bases
        min_slot = top_scores.argmin(axis=1)
        order = current_docs.argsort(axis=1)
        threshold = top_scores[row_indices, min_slot]
        exceeds_threshold = (
            np.take_along_axis(bounds, order, axis=1).cumsum(axis=1)
            > threshold[:, None]
        )
        pivot = current_docs[
            row_indices, order[row_indices, exceeds_threshold.argmax(axis=1)]
        ]
        active = exceeds_threshold[:, -1] & (pivot < num_docs)
        if not active.all():
            state = (
                rows,
                cursors,
                bounds,
                bases,
                top_scores,
                current_docs,
                min_slot,
                threshold,
                pivot,
            )
            (
                rows,
                cursors,
                bounds,
                bases,
                top_scores,
                current_docs,
                min_slot,
                threshold,
                pivot,
            ) = (values[active] for values in state)

        pivot_keys = bases + pivot[:, None]
        before_pivot = current_docs < pivot[:, None]
        cursors[before_pivot] = np.searchsorted(keys, pivot_keys[before_pivot])
        on_pivot = keys[cursors] == pivot_keys
        score = (scores[cursors] * on_pivot).sum(axis=1)
        cursors += on_pivot
        top_scores[np.arange(len(rows)), min_slot] = np.maximum(score, threshold)
        yield rows, pivot, score


def _build_accumulators(
    short_lists: PostingLists, query_rows: np.ndarray, num_queries: int
) -> PostingLists:
    """Merge each query's short posting lists into one, summing the scores per document."""
    keys, inverse = np.unique(
        np.repeat(query_rows, short_lists.sizes) * short_lists.documents
        + short_lists.places,
        return_inverse=True,
    )
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, inverse, short_lists.scores)
    rows, doc_ids = np.divmod(keys, short_lists.documents)
    return PostingLists(
        lengths_to_offsets(np.bincount(rows, minlength=num_queries)),
        doc_ids,
        totals,
        short_lists.documents,
    )


def _kth_largest(lists: PostingLists, k: int) -> np.ndarray:
    """Return the k-th largest score in each list, or 0 if the list has fewer than ``k`` entries."""
    sorted_scores = lists.scores[np.lexsort([-lists.scores, owners(lists.sizes)])]
    return np.append(sorted_scores, 0)[
        np.where(lists.sizes >= k, lists.offsets[:-1] + k - 1, -1)
    ]


def _concat_posting_lists(
    *parts: PostingLists,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate all lists plus a trailing empty one, and return their keys, scores and start offsets.

    Keys ascend, so one search advances any cursors. Each list ends in a sentinel past the last document to stop them.
    """
    num_docs = parts[0].documents
    sizes = np.concatenate([*(part.sizes for part in parts), [0]])
    list_ends = np.cumsum(sizes)
    doc_ids = np.insert(
        np.concatenate([part.places for part in parts]), list_ends, num_docs
    )
    scores = np.insert(np.concatenate([part.scores for part in parts]), list_ends, 0)
    return (
        owners(sizes + 1) * (num_docs + 1) + doc_ids,
        scores,
        lengths_to_offsets(sizes + 1)[:-1],
    )


def _select_top_hits(candidates: Iterator[Hits], top: int) -> Hits:
    def merge_top_k(hits: list[Hits]) -> Hits:
        query_rows, doc_ids, scores = _concat_hits(hits)
        order = np.lexsort([doc_ids, -scores, query_rows])
        order = order[
            (concat_ranges(0, find_runs(query_rows[order])[1]) < top)
            & (scores[order] > 0)
        ]
        return query_rows[order], doc_ids[order], scores[order]

    buffer, count = [_NO_HITS], 0
    for batch in candidates:
        buffer.append(batch)
        count += len(batch[0])
        if count > _MAX_WORK_PER_TRAVERSAL:
            buffer, count = [merge_top_k(buffer)], 0
    return merge_top_k(buffer)


def _concat_hits(hits: list[Hits]) -> Hits:
    return tuple(map(np.concatenate, zip(*hits)))
