"""Non-recursive suffix array construction by grouping (Baier, "Linear-time suffix sorting", CPM 2016).

The algorithm is sequential within a text, so it is vectorized across texts: each NumPy
operation advances every unfinished text by one step.
"""

from __future__ import annotations

import numpy as np

from stagedoor.llm.arrays import owners, concat_ranges, find_runs, runs_from_mask


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[offsets[t]:offsets[t + 1]]``, as indices into ``data``.

    Symbols are bytes, or any other integers from 0 up to ``2 ** 31``.
    """
    # Terminate each text with a sentinel that sorts before every symbol.
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    bounds = offsets + np.arange(len(offsets))
    text_ids = owners(np.diff(bounds))
    is_sentinel = symbols == 0
    groups = _SuffixGroups(text_ids << 32 | symbols)
    previous_smaller = _group_by_lyndon_prefix(groups, bounds, is_sentinel)
    suffixes = _emit_in_order(groups.first_slot, previous_smaller, bounds, is_sentinel)
    return (suffixes - text_ids)[~is_sentinel[suffixes]]


class _SuffixGroups:
    """Ordered groups of suffixes. Each group occupies a contiguous slot range and is identified by its first slot."""

    def __init__(self, first_symbols: np.ndarray) -> None:
        self.suffix_at = np.argsort(first_symbols)
        self.slot, self.first_slot, self.size = (
            np.zeros(len(first_symbols), np.int64) for _ in range(3)
        )
        self._settle(
            self.suffix_at, np.arange(len(first_symbols)), first_symbols[self.suffix_at]
        )

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes into new groups directly after their current ones, one per rank in ascending order."""
        keys = self.first_slot[suffixes] * len(self.slot) + ranks
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        old_groups = self.first_slot[suffixes]
        starts, promoted_counts = find_runs(old_groups)
        old_groups = old_groups[starts]
        self.size[old_groups] -= promoted_counts
        tail_starts = old_groups + self.size[old_groups]
        slots = concat_ranges(tail_starts, promoted_counts)

        # Swap the unpromoted suffixes in each group's tail with the promoted suffixes in its front.
        vacated_slots = self.slot[suffixes]
        vacated_slots = vacated_slots[
            vacated_slots < np.repeat(tail_starts, promoted_counts)
        ]
        self.slot[suffixes] = -1
        displaced = self.suffix_at[slots]
        displaced = displaced[self.slot[displaced] >= 0]
        self.suffix_at[vacated_slots], self.slot[displaced] = displaced, vacated_slots
        self.suffix_at[slots] = suffixes
        self._settle(suffixes, slots, keys[order])

    def _settle(
        self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray
    ) -> None:
        starts, sizes = find_runs(keys)
        self.slot[suffixes] = slots
        self.first_slot[suffixes] = np.repeat(slots[starts], sizes)
        self.size[slots[starts]] = sizes


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, bounds: np.ndarray, is_sentinel: np.ndarray
) -> np.ndarray:
    """Refine the groups in descending order until the suffixes in each share the same longest Lyndon prefix.

    Returns each suffix's previous-smaller pointer: the nearest preceding suffix in a lower group.
    """
    # Suffixes in unprocessed groups form a doubly linked list in text order.
    prev_suffix = np.arange(-1, len(is_sentinel) - 1)
    next_suffix = np.arange(1, len(is_sentinel) + 1)
    text_starts, cursors = bounds[:-1], bounds[1:] - 1
    while (active := cursors > text_starts).any():
        text_starts = text_starts[active]
        cursors = cursors[active]
        group_starts = groups.first_slot[groups.suffix_at[cursors]]
        members = np.sort(
            groups.suffix_at[concat_ranges(group_starts, cursors - group_starts + 1)],
            kind="stable",
        )

        # Group members that are adjacent in the list share the same previous smaller suffix.
        run_starts, run_lengths = runs_from_mask(
            prev_suffix[members] != np.roll(members, 1)
        )
        predecessors = prev_suffix[members[run_starts]]
        successors = next_suffix[members[run_starts + run_lengths - 1]]
        prev_suffix[members] = np.repeat(predecessors, run_lengths)
        next_suffix[predecessors], prev_suffix[successors] = successors, predecessors

        # Each predecessor's prefix is extended by the group's prefix, once per member that points to it.
        non_sentinel = ~is_sentinel[predecessors]
        groups.promote(predecessors[non_sentinel], run_lengths[non_sentinel])
        cursors = group_starts - 1
    return prev_suffix


def _emit_in_order(
    group_ids: np.ndarray,
    previous_smaller: np.ndarray,
    bounds: np.ndarray,
    is_sentinel: np.ndarray,
) -> np.ndarray:
    """Scan the suffixes in ascending order, appending those whose prefix ends at the current one to their groups."""
    suffixes = np.zeros(len(group_ids), np.int64)
    next_slot = np.arange(len(group_ids))
    is_placed = is_sentinel.copy()
    cursors, last_slots = bounds[:-1], bounds[1:] - 1
    suffixes[cursors] = last_slots
    while (active := cursors < last_slots).any():
        cursors = cursors[active]
        last_slots = last_slots[active]
        candidates = suffixes[cursors] - 1
        while len(candidates := candidates[~is_placed[candidates]]):
            target_groups = group_ids[candidates]
            slots = next_slot[target_groups]
            suffixes[slots], next_slot[target_groups], is_placed[candidates] = (
                candidates,
                slots + 1,
                True,
            )
            candidates = previous_smaller[candidates]
        cursors = cursors + 1
    return suffixes
