"""Tests for MinHash near-duplicate detection against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_text,
    brute_force_similarity_groups,
    words,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.plans import assert_scalable, plans_run
from trialframe.llm import jobs
from trialframe.llm.minhash import drop_near_duplicates, near_duplicate_groups
from trialframe.llm.sketches import SimilarityCriteria


def make_near_duplicate_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Generate near-duplicates above and below the threshold.

    The corpus also includes a transitive similarity chain, shared boilerplate and very short texts.
    """
    rng = Random(seed)
    texts = [None, "", " \n", "a", "A", "a b c", "a  B\tc", "a b c d", "É", "é"]
    for size, count in [(60, 15), (150, 120), (900, 12)]:
        base_words = words(rng, size)
        texts += [
            " ".join(apply_random_edits(rng, base_words, rng.randint(0, size // 20)))
            for _ in range(count)
        ]
    chain_words = words(rng, 200)
    boilerplate = words(rng, 60)
    for _ in range(25):
        chain_words = apply_random_edits(rng, chain_words, 3)
        texts += [
            " ".join(chain_words),
            " ".join(boilerplate + words(rng, rng.randint(2, 30))),
        ]
    texts += [texts[30].upper()] * 100
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "options"),
    [
        ("0.85", {}),
        ("0.85", {"group_size": 8}),
        ("0.8", {"group_size": 30, "sketch_size": 32}),
    ],
)
def test_groups_match_brute_force(spark, small_blocks, threshold, options):
    rows = make_near_duplicate_corpus(len(options))
    with plans_run() as plans:
        groups_df = near_duplicate_groups(
            make_documents_df(spark, rows), float(threshold), **options
        )
    assert_rows_equal(groups_df, brute_force_similarity_groups(rows, threshold))
    assert_scalable(groups_df, *plans)


def test_matches_pairs_at_threshold_but_not_below(spark):
    rng, rows = Random(1), []
    for pair_id, size in enumerate([20, 100, 200, 1000, 4000] * 20):
        tokens = words(rng, size + 4)
        n_shared = size * 17 // 20 - pair_id % 2
        rows += [
            (2 * pair_id, " ".join(tokens)),
            (2 * pair_id + 1, " ".join(tokens[: n_shared + 4])),
        ]
    dropped_df = near_duplicate_groups(make_documents_df(spark, rows), 0.85).where(
        "NOT kept"
    )
    assert_rows_equal(
        dropped_df.select("doc_id", "component_id"),
        [(n + 1, n) for n in range(0, 200, 4)],
    )


def test_treats_duplicate_rows_consistently_and_keeps_null_ids(spark):
    text = random_text(1, 30)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, None),
        (4, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, rows)), rows[:3] + rows[5:]
    )


def test_sketch_slack_separates_dissimilar_documents_from_near_duplicates():
    slack = SimilarityCriteria(Fraction(17, 20), 5, 128).sketch_slack(
        np.array([1, 17, 100_000])
    )
    assert slack[:2].tolist() == [0, 3] and 0.15 * 128 < slack[2] < 0.4 * 128


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.near_duplicates(spark, sample_dir), "near_duplicates", sample_dir
    )
