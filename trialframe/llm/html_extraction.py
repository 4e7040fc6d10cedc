"""Extract the main text of web pages with a recurrent block labeller.

Follows Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). Each leaf of a page is encoded as a feature vector of its tag path and hashed words. A
bidirectional LSTM runs over the sequence, so each leaf is classified in the context of the page.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trialframe.llm.arrays import (
    ALPHANUMERIC_TABLE,
    TextBuffer,
    WordIndex,
    lengths_to_offsets,
    segment_ids,
)
from trialframe.llm.html_blocks import Leaf, read_leaves
from trialframe.llm.html_layouts import generate_pages
from trialframe.llm.lstm import BiLstm, train_lstm
from trialframe.llm.tasks import map_arrow, text_or_empty

WORD_BUCKETS = 64
MAX_PATH_TERMS = 256


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article, without menus, ads, comments or other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order by a blank line. Null or empty pages, and pages without main text, yield an
    empty string. Each page is parsed in full, regardless of length or markup, and independently,
    so there is no shuffle. ``labeller`` defaults to :func:`standard_labeller`.
    """
    labeller = labeller or standard_labeller()
    return pages.withColumn(
        "text", map_arrow(labeller.extract, text_or_empty(html_column), "string")
    )


@cache
def standard_labeller(n_pages: int = 2500) -> BlockLabeller:
    """Train a labeller on ``n_pages`` synthetic pages. Takes a few seconds; cached per process."""
    return train_labeller(generate_pages(n_pages))


def train_labeller(pages: Iterable[str], n_steps: int = 800) -> BlockLabeller:
    """Train a labeller on pages labelled with ``data-main`` (1 for main text, 0 for boilerplate)."""
    parsed_pages = [leaves for leaves in map(read_leaves, pages) if leaves]
    if not parsed_pages:
        raise ValueError("none of the training pages has any text")
    doc_freq = Counter(
        term
        for leaves in parsed_pages
        for term in set().union(*map(_path_terms, leaves))
    )
    top_terms = sorted(doc_freq, key=lambda term: (-doc_freq[term], term))[
        :MAX_PATH_TERMS
    ]
    path_columns = {term: index for index, term in enumerate(top_terms)}
    features = [_build_features([leaves], path_columns) for leaves in parsed_pages]
    labels = [
        np.array([leaf.element.label for leaf in leaves], np.float32)
        for leaves in parsed_pages
    ]
    return BlockLabeller(path_columns, train_lstm(features, labels, n_steps))


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and its mapping from path terms to feature indices."""

    path_columns: dict[str, int]
    network: BiLstm

    def label(self, pages: Sequence[list[Leaf]]) -> list[np.ndarray]:
        """Return one boolean mask per page, marking the leaves predicted to be main text."""
        lengths = np.array([len(leaves) for leaves in pages])
        logits = self.network.logits(_build_features(pages, self.path_columns), lengths)
        return np.split(logits > 0, lengths_to_offsets(lengths)[1:-1])

    def extract(self, html: pa.Array) -> pa.Array:
        """Return the main text of each page."""
        pages = [read_leaves(page) for page in html.to_pylist()]
        main_leaves = map(compress, pages, self.label(pages))
        return pa.array(
            ["\n\n".join(leaf.text for leaf in leaves) for leaves in main_leaves]
        )


def _build_features(
    pages: Sequence[list[Leaf]], path_columns: dict[str, int]
) -> np.ndarray:
    """Build one row per leaf: multi-hot path terms, hashed word frequencies and context features."""
    leaves = [leaf for page in pages for leaf in page]
    context = [
        _context_features(page, index) for page in pages for index in range(len(page))
    ]
    n_terms = len(path_columns)
    matrix = np.zeros(
        (len(leaves), n_terms + WORD_BUCKETS + _NUM_CONTEXT_FEATURES), np.float32
    )
    term_indices = [
        row * matrix.shape[1] + path_columns[term]
        for row, leaf in enumerate(leaves)
        for term in _path_terms(leaf)
        if term in path_columns
    ]
    matrix.put(term_indices, 1)

    texts = TextBuffer.from_arrow(pa.array([leaf.text for leaf in leaves], pa.string()))
    words = WordIndex(texts.lower(), ALPHANUMERIC_TABLE)
    rows = segment_ids(words.counts)
    buckets = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    weights = (1 / np.maximum(words.counts, 4)).astype(np.float32)
    np.add.at(matrix.ravel(), rows * matrix.shape[1] + n_terms + buckets, weights[rows])

    matrix[:, -_NUM_CONTEXT_FEATURES:] = np.reshape(
        context, (-1, _NUM_CONTEXT_FEATURES)
    )
    page_chars = [sum(len(leaf.text) for leaf in page) for page in pages]
    matrix[:, -2:] /= np.repeat(page_chars, [len(page) for page in pages])[:, None]
    return matrix


def _path_terms(leaf: Leaf) -> list[str]:
    return [f"leaf <{leaf.element.tag}>", *leaf.element.path]


_NUM_CONTEXT_FEATURES = 8


def _context_features(page: list[Leaf], index: int) -> tuple[float, ...]:
    """Return a bias term, the leaf's text statistics, and its sibling and ancestor features."""
    leaf = page[index]
    parent = leaf.element.parent or leaf.element
    return (
        1.0,
        min(math.log(len(leaf.text)), 7) / 4 - 1,
        leaf.link_share,
        leaf.text[-1] in ".!?",
        index > 0 and page[index - 1].element.parent is parent,
        index + 1 < len(page) and page[index + 1].element.parent is parent,
        parent.n_chars,
        (parent.parent or parent).n_chars,
    )
