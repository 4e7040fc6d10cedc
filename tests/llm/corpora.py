"""Synthetic corpora and brute-force reference implementations of the deduplication operators."""

from __future__ import annotations

import string
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby
from random import Random

from pyspark.sql import DataFrame, SparkSession

Rows = Sequence[tuple[int | None, str | None]]


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(words(Random(seed), n_words))


def apply_random_edits(
    rng: Random, base_words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``base_words`` with random substitutions, deletions and insertions."""
    edited = list(base_words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def make_overlapping_corpus(seed: int, count: int = 150) -> Rows:
    """Generate documents with shared passages, including hot, periodic and edge-case texts."""
    rng = Random(seed)
    passages = [words(rng, 120) for _ in range(4)]
    passages += [["ab"] * 90, ["é€", "😀"] * 50, rng.choices("xy", k=150)]

    def sample_excerpt() -> list[str]:
        passage = rng.choice(passages + passages[:1] * 4)
        start = rng.choice([0, rng.randrange(60)])
        return apply_random_edits(
            rng, passage[start : start + rng.randint(3, 110)], rng.choice([0, 0, 1])
        )

    def make_text() -> str:
        segments = [
            sample_excerpt() + words(rng, rng.randint(0, 9))
            for _ in range(rng.randint(1, 3))
        ]
        return rng.choice([" ", " ", " ", "\n", " \t"]).join(sum(segments, []))

    texts = [make_text() for _ in range(count)]
    texts += [texts[0]] * (count // 2) + [
        None,
        "",
        " \n",
        "a" * 700,
        "a" * 50,
        "a" * 49,
    ]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def expected_removal_masks(
    sequences: dict[int, Sequence], length: int
) -> dict[int, list[bool]]:
    """Flag each element covered by a window that also occurs in a sequence with a smaller id."""
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        windows = [
            sequence[start : start + length]
            for start in range(len(sequence) - length + 1)
        ]
        masks[doc_id] = [False] * len(sequence)
        for start, window in enumerate(windows):
            if window in seen:
                masks[doc_id][start : start + length] = [True] * length
        seen.update(windows)
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def brute_force_similarity_groups(
    rows: Rows, threshold: str, shingle_words: int = 5
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity.

    Return ``(doc_id, shingle count, component_id, kept)`` per document. The component id is the
    smallest id in the connected component, and only the document with that id is kept.
    """
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_words + 1, 1) if tokens else 0)
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_words]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and n_shared >= Fraction(threshold) * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (i, len(shingles[i]), min(groups[i]), min(groups[i]) == i) for i in shingles
    ]
