"""Tests for suffix arrays and byte- and word-level substring deduplication against brute force."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    make_overlapping_corpus,
    random_text,
    expected_removal_masks,
    mask_to_spans,
    words,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.plans import get_query_plan
from trialframe.llm import jobs
from trialframe.llm.arrays import TextBuffer
from trialframe.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_words
from trialframe.llm.suffix_array import build_suffix_arrays
from trialframe.llm.suffix_dedup import deduplicate_text_bytes, remove_repeated_bytes


@settings(max_examples=300)
@example(
    [
        b"graindraining",
        b"",
        b"a" * 60,
        b"ab" * 30,
        b"abaababaabaababaababa",
        b"\xff\x00",
    ]
)
@given(st.lists(st.binary() | st.text("ab", min_size=20).map(str.encode)))
def test_suffix_arrays_match_naive_sort(strings):
    texts = TextBuffer.from_arrow(pa.array(strings, pa.binary()))
    expected = [
        offset + start
        for text, offset in zip(strings, texts.offsets)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert build_suffix_arrays(texts).tolist() == expected


@pytest.mark.parametrize(("seed", "length"), [(1, 50), (2, 50), (3, 12), (4, 101)])
def test_byte_deduplication_matches_brute_force(spark, small_blocks, seed, length):
    rows = make_overlapping_corpus(seed)
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in rows}
    masks = expected_removal_masks(bytes_by_id, length)
    results = remove_repeated_bytes(make_documents_df(spark, rows), length).collect()
    assert sorted((row.doc_id, row.text) for row in results) == sorted(rows)
    for row in results:
        mask = masks[row.doc_id]
        assert [tuple(span) for span in row.removed_spans] == mask_to_spans(mask)
        assert row.kept_bytes == bytes(
            b for b, removed in zip(bytes_by_id[row.doc_id], mask) if not removed
        )


def test_drops_partially_removed_utf8_characters_from_text(spark):
    shared_text = random_text(1, 20)
    # In UTF-8, "ä" and "Ĥ" share their last byte; "é" and "è" share their first.
    docs = make_documents_df(
        spark, [(1, f"ä{shared_text}é"), (2, f"<Ĥ{shared_text}è>")]
    )
    second_doc = remove_repeated_bytes(docs).where("doc_id = 2").first()
    assert (second_doc.kept_bytes, second_doc.kept_text) == (b"<\xc4\xa8>", "<>")
    assert_rows_equal(
        deduplicate_text_bytes(docs), [(1, f"ä{shared_text}é"), (2, "<>")]
    )


def test_matches_do_not_span_document_boundaries(spark):
    text = random_text(2, 30)[:80]
    rows = [(n, text[:40] if n % 2 else text[40:]) for n in range(1, 200)] + [
        (200, text)
    ]
    assert (
        remove_repeated_bytes(make_documents_df(spark, rows))
        .where("size(removed_spans) > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("seed", "window"), [(1, 50), (2, 50), (3, 1), (4, 13), (5, 61)]
)
def test_word_deduplication_matches_brute_force(spark, small_blocks, seed, window):
    rows = make_overlapping_corpus(seed)
    words_by_id = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in rows
    }
    masks = expected_removal_masks(words_by_id, window)
    results = remove_repeated_words(make_documents_df(spark, rows), window).collect()
    assert sorted((row.doc_id, row.text) for row in results) == sorted(rows)
    for row in results:
        mask = masks[row.doc_id]
        assert (row.n_words, [*map(tuple, row.removed_spans)]) == (
            len(mask),
            mask_to_spans(mask),
        )
        expected_words = [
            word for word, removed in zip(words_by_id[row.doc_id], mask) if not removed
        ]
        assert row.kept_text.encode().split() == expected_words


def test_detects_50_word_but_not_49_word_repeats_at_every_alignment(spark):
    rng, rows, expected = Random(1), [], []
    for pair_id, length in enumerate([50] * 441 + [49] * 441):
        passage = words(rng, length)
        offsets = divmod(pair_id % 441, 21)
        for copy_index, offset in enumerate(offsets):
            rows.append(
                (
                    2 * pair_id + copy_index,
                    " ".join([f"{pair_id}.{copy_index}"] * offset + passage),
                )
            )
        expected += [(2 * pair_id + 1, offsets[1], offsets[1] + 50)] * (length == 50)
    result_df = remove_repeated_words(make_documents_df(spark, rows))
    assert_rows_equal(result_df.selectExpr("doc_id", "inline(removed_spans)"), expected)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_ignores_repeats_within_same_id_and_orders_null_ids_last(spark, remove):
    text = random_text(3, 60)
    result_df = remove(
        make_documents_df(spark, [(None, text), (7, text), (7, text), (9, text)])
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept_text"),
        [(None, ""), (7, text), (7, text), (9, "")],
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_texts_are_shuffled_once(spark, remove):
    result_df = remove(make_documents_df(spark, make_overlapping_corpus(1)))
    result_df.collect()
    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("+- Exchange hashpartitioning(block") == 1


def test_repeated_words_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.repeated_words(spark, sample_dir), "repeated_words", sample_dir
    )
