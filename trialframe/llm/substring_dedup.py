"""Word-level substring deduplication across documents, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that every residue is the difference
of two of them. Wherever two copies of a passage start, both therefore reach a cover position at
the same word within one period. Only the *anchors* starting at those positions are hashed and
compared across the corpus (5 of every 21 positions for 50-word windows), and no match is missed.

Shared anchors are then extended. Overlapping anchors at the same offset from their first
occurrence in the same source document form a chain, which guarantees that the whole range matches.
At the ends of a chain, each anchor is extended to every window containing it, and those windows
are compared.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trialframe.llm.arrays import (
    WordIndex,
    to_list_array,
    to_struct_array,
    interval_mask,
    segment_ids,
    find_runs,
    window_hashes,
)
from trialframe.llm.blocks import (
    Block,
    BlockedCorpus,
    FirstOccurrences,
    HashOccurrences,
)

# Perfect difference sets (minimum-size covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_RESULT_SCHEMA = (
    "n_words long, removed_spans array<struct<start:long,end:long>>, kept_text string"
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input and never cross document boundaries. Adds these columns:

    - ``n_words``: the number of words in the input;
    - ``removed_spans``: the maximal removed spans, as half-open, zero-based word offsets;
    - ``kept_text``: the text without the removed words and their trailing whitespace.

    Null text is treated as empty, and text shorter than ``window`` words is unchanged. Duplicates
    within a document are kept. Rows with the same id are not deduplicated against each other, and
    null ids sort last. An empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    corpus = BlockedCorpus(docs, id_column, text_column)
    anchor_matches = corpus.look_up(lambda block: _BlockMatcher(block, window).anchors)
    window_matches = corpus.look_up(
        lambda block, matches: _BlockMatcher(block, window).extend(matches)[1],
        anchor_matches,
    )
    return corpus.with_columns(
        lambda block, *matches: _BlockMatcher(block, window).remove(*matches),
        _RESULT_SCHEMA,
        anchor_matches,
        window_matches,
    )


class _BlockMatcher:
    """Find and remove duplicate windows in one block. Positions are word offsets in the block."""

    def __init__(self, block: Block, window: int) -> None:
        self.block, self.window = block, window
        self.words = WordIndex(block.texts)
        self.row_of = segment_ids(self.words.counts)
        # A window must fit an anchor at every residue, and anchors one period apart must overlap.
        self.period = max(
            period for period in DIFFERENCE_COVERS if 2 * period <= window + 1
        )
        self.anchor_words = window - self.period + 1

    @cached_property
    def anchors(self) -> HashOccurrences:
        """The hashed word sequences starting at each document's difference-cover positions."""
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        offset_in_doc = np.arange(len(self.row_of)) - self.words.offsets[self.row_of]
        in_bounds = offset_in_doc + self.anchor_words <= self.words.counts[self.row_of]
        starts = np.flatnonzero(in_cover[offset_in_doc % self.period] & in_bounds)
        return self._sequences(starts, self.anchor_words)

    def extend(self, anchor_matches: pa.Table) -> tuple[np.ndarray, HashOccurrences]:
        """Return a mask of the duplicate windows confirmed by anchor chains, and the remaining
        candidate windows that contain a shared anchor."""
        first_occurrences = self.anchors.firsts(anchor_matches)
        is_confirmed = self._within_chains(first_occurrences)
        positions = self.anchors.positions[first_occurrences.shared]
        rows = self.anchors.rows[first_occurrences.shared]
        min_starts = np.maximum(positions - self.period + 1, self.words.offsets[rows])
        max_starts = np.minimum(positions, self.words.offsets[rows + 1] - self.window)
        is_candidate = self._between(min_starts, max_starts)
        return is_confirmed, self._sequences(
            np.flatnonzero(is_candidate & ~is_confirmed), self.window
        )

    def remove(self, anchor_matches: pa.Table, window_matches: pa.Table) -> dict:
        """Remove duplicate windows and return the result columns for the block's rows."""
        is_duplicate, candidates = self.extend(anchor_matches)
        has_earlier_match = (
            candidates.firsts(window_matches).doc_ids
            < self.block.doc_ids[candidates.rows]
        )
        is_duplicate[candidates.positions[has_earlier_match]] = True
        starts = np.flatnonzero(is_duplicate)
        is_removed = interval_mask(len(is_duplicate), starts, starts + self.window)

        starts, lengths = find_runs(is_removed, self.row_of)
        starts, ends = (
            starts[is_removed[starts]],
            (starts + lengths)[is_removed[starts]],
        )
        rows = self.row_of[starts]
        texts = self.block.texts
        words = self.words
        next_word_starts = np.append(words.starts, len(texts.raw))[ends]
        byte_ends = np.minimum(next_word_starts, texts.offsets[rows + 1])
        kept_texts = texts.without(
            interval_mask(len(texts.raw), words.starts[starts], byte_ends)
        )
        spans = to_struct_array(
            start=starts - words.offsets[rows], end=ends - words.offsets[rows]
        )
        return {
            "n_words": words.counts,
            "removed_spans": to_list_array(
                spans, np.bincount(rows, minlength=len(texts))
            ),
            "kept_text": kept_texts.to_arrow(),
        }

    def _within_chains(self, first_occurrences: FirstOccurrences) -> np.ndarray:
        is_duplicate = first_occurrences.doc_ids < self.block.doc_ids[self.anchors.rows]
        positions = self.anchors.positions[is_duplicate]
        source_ids = first_occurrences.doc_ids[is_duplicate]
        shifts = positions - first_occurrences.positions[is_duplicate]
        order = np.lexsort((shifts, source_ids))
        positions = positions[order]
        n_gaps = np.cumsum(np.diff(positions, prepend=0) > self.anchor_words)
        chain_starts, lengths = find_runs(
            source_ids[order], shifts[order], self.row_of[positions], n_gaps
        )
        return self._between(
            positions[chain_starts],
            positions[chain_starts + lengths - 1] + self.anchor_words - self.window,
        )

    def _between(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        non_empty = lower_bounds <= upper_bounds
        return interval_mask(
            len(self.row_of), lower_bounds[non_empty], upper_bounds[non_empty] + 1
        )

    def _sequences(self, starts: np.ndarray, width: int) -> HashOccurrences:
        hashes, routing_hashes = (
            window_hashes(self.words.hashes, starts, width, seed) for seed in (1, 2)
        )
        return HashOccurrences(
            self.block, hashes, self.row_of[starts], starts, routing_hashes
        )
