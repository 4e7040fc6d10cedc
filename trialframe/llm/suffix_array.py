"""Non-recursive suffix array construction by suffix grouping.

The algorithm is from Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array
Construction" (2016); its second phase processes one group at a time, as in Bertram, Ellert and
Fischer, "Lyndon Words Accelerate Suffix Sorting" (2021).

A group is the set of suffixes that start with the same Lyndon word, and its id is the lowest rank
it will be assigned. Each suffix is processed once per phase. A single text has too little work per
group to vectorise with NumPy, so texts are batched and each step processes one group per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trialframe.llm.arrays import TextBuffer, segment_ids, concat_ranges, find_runs


def build_suffix_arrays(texts: TextBuffer) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts, as positions in the text buffer.

    The result has the same layout as ``texts``. The number of steps is at most the length of the
    longest text.
    """
    size = len(texts.raw)
    # Position ``size`` is a sentinel for the empty suffix at the end of every text.
    rank = np.full(size + 1, -1)
    suffix_arrays = np.empty(size, np.int64)
    for step in reversed(list(_finalize_groups_descending(texts))):
        # Each suffix is its group's Lyndon word, repeated, followed by a suffix of a lower group.
        # Sort by repeat count, then by the already computed rank of that lower suffix.
        index = np.arange(len(step.members))
        repeats = step.run_lengths.cumsum().repeat(step.run_lengths) - index
        tail_ranks = rank[step.next_smaller].repeat(step.run_lengths)
        sorted_suffixes = step.members[
            ((step.groups + repeats) * (size + 1) + tail_ranks).argsort(kind="stable")
        ]
        ranks = step.groups + index - step.groups.searchsorted(step.groups)
        rank[sorted_suffixes] = ranks
        suffix_arrays[ranks] = sorted_suffixes
    return suffix_arrays


class _GroupingStep(NamedTuple):
    """One finalised group per text. A run is a sequence of members adjacent in the linked list."""

    members: np.ndarray
    groups: np.ndarray
    run_lengths: np.ndarray
    next_smaller: np.ndarray


def _finalize_groups_descending(texts: TextBuffer) -> Iterator[_GroupingStep]:
    """Finalise groups in descending order, appending each Lyndon word to the preceding one."""
    size = len(texts.raw)
    non_empty = texts.offsets[1:] > texts.offsets[:-1]
    lower_bounds = texts.offsets[:-1][non_empty]
    upper_bounds = texts.offsets[1:][non_empty]
    # Suffixes of pending groups form a doubly linked list in text order. All are smaller than the
    # current group, so a run's neighbours in the list are its previous and next smaller suffixes.
    prev_links = np.arange(-1, size)
    next_links = np.arange(1, size + 2)
    prev_links[lower_bounds] = next_links[upper_bounds - 1] = size
    groups = _SuffixGroups(texts)
    while len(upper_bounds):
        current_groups = groups.ending_at[upper_bounds]
        members, group_ids = groups.members(current_groups)
        predecessors = prev_links[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        run_offsets = is_boundary.nonzero()[0]
        run_lengths = run_offsets[1:] - run_offsets[:-1]
        previous_smaller = predecessors[run_offsets[:-1]]
        next_smaller = next_links[members[run_offsets[1:] - 1]]
        next_links[previous_smaller], prev_links[next_smaller] = (
            next_smaller,
            previous_smaller,
        )
        yield _GroupingStep(members, group_ids, run_lengths, next_smaller)

        has_previous = previous_smaller != size
        groups.promote(previous_smaller[has_previous], run_lengths[has_previous])
        has_pending = current_groups > lower_bounds
        lower_bounds = lower_bounds[has_pending]
        upper_bounds = current_groups[has_pending]


class _SuffixGroups:
    """Track each group's members and rank range. Suffixes are initially grouped by first byte.

    Member lists are append-only. Stale entries for reassigned suffixes are skipped on read.
    """

    def __init__(self, texts: TextBuffer) -> None:
        size = len(texts.raw)
        self.ending_at = np.empty(size + 1, np.int64)
        self._group_of, self._end, self._list_start, self._list_length = np.empty(
            (4, size), int
        )
        self._lists = np.empty(2 * size, np.int64)
        self._n_listed = 0

        text_ids = segment_ids(np.diff(texts.offsets)).astype(
            np.min_scalar_type(len(texts))
        )
        suffixes = np.lexsort((texts.data, text_ids))
        self._create(suffixes, *find_runs(texts.data[suffixes], text_ids))

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups' suffixes, in text order within each group, and their group ids."""
        lengths = self._list_length[groups]
        suffixes = self._lists[concat_ranges(self._list_start[groups], lengths)]
        group_ids = groups.repeat(lengths)
        is_member = self._group_of[suffixes] == group_ids
        return suffixes[is_member], group_ids[is_member]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old rank range, by ascending repeats."""
        old_groups = self._group_of[suffixes]
        sort_keys = old_groups * len(self._group_of) + repeats
        order = sort_keys.argsort(kind="stable")
        starts, sizes = find_runs(sort_keys[order])
        old_groups = old_groups[order[starts]]

        first_subgroup, n_subgroups = find_runs(old_groups)
        split_groups = old_groups[first_subgroup]
        new_end = self._end[split_groups] - np.add.reduceat(sizes, first_subgroup)
        self._end[split_groups] = new_end
        non_empty = new_end > split_groups
        self.ending_at[new_end[non_empty]] = split_groups[non_empty]
        self._create(
            suffixes[order],
            (new_end - starts[first_subgroup]).repeat(n_subgroups) + starts,
            sizes,
        )

    def _create(
        self, suffixes: np.ndarray, groups: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._group_of[suffixes] = groups.repeat(sizes)
        self._end[groups] = ends = groups + sizes
        self.ending_at[ends] = groups
        self._list_start[groups] = sizes.cumsum() + (self._n_listed - sizes)
        self._list_length[groups] = sizes
        self._lists[self._n_listed : self._n_listed + len(suffixes)] = suffixes
        self._n_listed += len(suffixes)
