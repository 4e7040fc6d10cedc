"""Shingle sets, bottom-k sketches, and near-duplicate matching within a candidate group."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trialframe.llm.arrays import (
    TextBuffer,
    WordIndex,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    window_hashes,
)

# Maximum probability that sketch filtering misses a pair exactly at the similarity threshold.
MISS_PROBABILITY = 1e-9


@dataclass(frozen=True)
class SimilarityCriteria:
    """Near-duplicate matching criteria and the sketch filtering bounds derived from them."""

    threshold: Fraction
    shingle_words: int
    sketch_size: int

    def shingle_sets(self, texts: TextBuffer) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes, ascending; the first k form its sketch."""
        words = WordIndex(texts.lower())
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = window_hashes(words.hashes, starts, widths.repeat(counts))
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )
        return [values[find_runs(values)[0]] for values in sorted_hashes]

    def reached(self, intersection_size, size, other_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        union_size = size + other_size - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def set_slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        max_distance = 1 - self.threshold
        return sizes * max_distance.numerator // max_distance.denominator

    def sketch_slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of unshared hashes in the sketch of a matching pair's union."""
        ratio = 1 / self.threshold - 1
        return np.minimum(
            sizes * ratio.numerator // ratio.denominator, self._sampled_slack
        )

    @cached_property
    def _sampled_slack(self) -> int:
        k, tail_probability = self.sketch_size, 0
        for n in range(k, 0, -1):
            tail_probability += (
                math.comb(k, n) * (1 - self.threshold) ** n * self.threshold ** (k - n)
            )
            if tail_probability > MISS_PROBABILITY:
                return n
        return 0


def link_near_duplicates(members: pa.Table, similarity: SimilarityCriteria) -> pa.Table:
    """Merge the ``component`` labels of matching group members into (``node``, ``root``) edges.

    Members are compared only if they share an inverted list and are not yet connected. A cluster of
    near duplicates therefore costs about one comparison per member, and the edges form a forest.
    """
    labels = members["component"].to_numpy()
    group = _GroupShingleSets(
        similarity, TextBuffer.from_arrow(members["text"]), members["reach"].to_numpy()
    )
    roots = labels.copy()
    inverted_index = defaultdict(lambda: np.zeros(len(labels), bool))
    for member, hashes in enumerate(members["values"].to_pylist()):
        overlaps = np.sum(
            [inverted_index[shingle_hash] for shingle_hash in hashes], axis=0
        )
        candidates = np.argsort(-overlaps, kind="stable")[: np.count_nonzero(overlaps)]
        # Check the likeliest candidates first, since one match usually makes the rest redundant.
        for batch in (candidates[:4], candidates[4:]):
            matches = group.linked(member, batch[roots[batch] != roots[member]])
            if len(matches):
                merged_roots = np.append(roots[matches], roots[member])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        for shingle_hash in hashes:
            inverted_index[shingle_hash][member] = True
    nodes, first_indices = np.unique(labels[labels != roots], return_index=True)
    return pa.table({"node": nodes, "root": roots[labels != roots][first_indices]})


class _GroupShingleSets:
    """The shingle sets of a group's members, encoded as dense ids that preserve hash order."""

    def __init__(
        self,
        similarity: SimilarityCriteria,
        texts: TextBuffer,
        max_overlaps: np.ndarray,
    ) -> None:
        sets = similarity.shingle_sets(texts)
        self.similarity = similarity
        self.reaches = max_overlaps
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.starts = lengths_to_offsets(self.sizes)
        distinct_hashes, self.shingles = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._marks = np.zeros(len(distinct_hashes), bool)

    def linked(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that pass the size, sketch and exact Jaccard filters."""
        for predicate in (self._by_size, self._by_sketch, self._by_set):
            if len(candidates):
                candidates = candidates[predicate(member, candidates)]
        return candidates

    def _by_size(self, member: int, candidates: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(self.reaches[member], self.reaches[candidates])
        return self.similarity.reached(
            max_overlap, self.sizes[member], self.sizes[candidates]
        )

    def _by_sketch(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Filter on estimated similarity: the fraction of the union's sketch in both sketches."""
        k = self.similarity.sketch_size
        member_sketch = self._set(member)[:k]
        lengths = np.minimum(self.sizes[candidates], k)
        values = self.shingles[concat_ranges(self.starts[candidates], lengths)]
        offsets = lengths_to_offsets(lengths)[:-1]
        is_shared = self._among(values, member_sketch)
        cum_unshared = lengths_to_offsets(~is_shared)
        union_rank = (
            member_sketch.searchsorted(values)
            + cum_unshared[:-1]
            - cum_unshared[offsets].repeat(lengths)
        )
        intersection_size = np.add.reduceat(is_shared & (union_rank < k), offsets)
        union_size = np.minimum(
            len(member_sketch) + np.add.reduceat(~is_shared, offsets), k
        )
        return union_size - intersection_size <= self.similarity.sketch_slack(
            self.sizes[member]
        )

    def _by_set(self, member: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self.sizes[candidates]
        is_shared = self._among(
            self.shingles[concat_ranges(self.starts[candidates], sizes)],
            self._set(member),
        )
        intersection_size = np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1])
        return self.similarity.reached(intersection_size, self.sizes[member], sizes)

    def _set(self, member: int) -> np.ndarray:
        return self.shingles[self.starts[member] : self.starts[member + 1]]

    def _among(self, values: np.ndarray, lookup_set: np.ndarray) -> np.ndarray:
        self._marks[lookup_set] = True
        is_present = self._marks[values]
        self._marks[lookup_set] = False
        return is_present
