"""Test BPE against tiktoken and section token counts against a per-token reference implementation."""

import base64
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from tests.llm.corpora import make_documents_df
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import read_rows
from trialframe.llm import jobs
from trialframe.llm.arrays import TextBuffer, to_list_array
from trialframe.llm.token_counts import (
    ALLOCATION_RULES,
    count_section_tokens,
    concat_fields_with_sections,
    prose_sections,
)

GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = [
    *[
        "",
        " ",
        "It's 2 o'clock, isn't it?",
        "a  b\n\n c\t\r\n",
        "<|endoftext|>",
        "\0\x1c\x7f x",
    ],
    *[
        "naïve 😀🧪 日本語のテキスト",
        "a \u00a0b \u2003 c\u3000 d \x85e",
        "Привет,  мир ",
        "=" * 999,
    ],
]


@pytest.fixture(scope="module")
def encoding(vocabulary):
    pairs = map(bytes.split, vocabulary.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "test", pat_str=GPT2_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300)
@example(TEXTS)
@given(st.lists(st.text() | st.text(" \n\t\u00a0\u2009ats'1é—")))
def test_codec_matches_tiktoken_and_round_trips(vocabulary, encoding, texts):
    text_buffer = TextBuffer.from_arrow(pa.array(texts, pa.string()))
    encoded = vocabulary.codec.encode(text_buffer)
    assert to_list_array(*encoded).to_pylist() == [
        encoding.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.codec.decode(*encoded).to_arrow() == text_buffer.to_arrow()


def test_offsets_match_tokenizer_on_full_text(spark, vocabulary):
    docs_df = make_documents_df(spark, list(enumerate([*TEXTS, None])))
    for text, tokens in docs_df.select(
        "text", vocabulary.encode_with_offsets("text")
    ).collect():
        expected = vocabulary.codec.tokenizer.encode(text or "")
        assert [(t.id, (t.start, t.end)) for t in tokens] == list(
            zip(expected.ids, expected.offsets)
        )


def test_decode_joins_multi_token_characters_and_replaces_invalid_sequences(
    spark, vocabulary, encoding
):
    ids = encoding.encode_ordinary("a𓀀")
    cases = [
        (ids, "a𓀀"),
        (ids[:-1], "a�"),
        ([10**6, -1, None], "���"),
        ([], ""),
        (None, ""),
    ]
    df = spark.createDataFrame(cases, "ids array<long>, text string")
    assert collect_rows(df.select("ids", vocabulary.decode("ids"))) == cases


def test_round_trip_report_matches_tiktoken(spark, sample_dir, encoding):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = encoding.encode_ordinary(row["text"])
        digests = [
            sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(jobs.bpe_round_trip(spark, sample_dir), expected)


def expected_section_counts(
    offsets, section_by_pos: dict[int, str], rule: str
) -> dict[str | None, float]:
    totals = {}
    for start, end in offsets:
        char_sections = [
            section_by_pos[pos] for pos in range(start, end) if pos in section_by_pos
        ] or [None]
        assigned_sections = {
            "first": char_sections[:1],
            "last": char_sections[-1:],
            "majority": [max(reversed(char_sections), key=char_sections.count)],
            "proportional": char_sections,
        }[rule]
        for name in assigned_sections:
            totals[name] = totals.get(name, 0) + 1 / len(assigned_sections)
    return totals


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_sections_with_gaps_and_overlaps(spark, vocabulary, rule):
    rng = Random(1)

    def make_random_sections() -> list[tuple]:
        starts = rng.choices(range(25), k=rng.randint(0, 9))
        return [
            (f"s{n}", start, start + rng.randint(-1, 7))
            for n, start in enumerate(starts)
        ]

    rows = [(text, make_random_sections()) for text in TEXTS * 30]
    df = spark.createDataFrame(
        rows, "text string, s array<struct<name:string,start:int,end:int>>"
    )
    for row in count_section_tokens(df, "s", vocabulary, rule).collect():
        sorted_sections = sorted(row.s, key=lambda section: section.start)
        section_by_pos = {
            pos: s.name
            for s in reversed(sorted_sections)
            for pos in range(s.start, s.end)
        }
        offsets = vocabulary.codec.tokenizer.encode(row.text).offsets
        actual = {s.name: s.tokens for s in row.section_tokens} | {
            None: row.n_unassigned
        }
        expected = dict.fromkeys(actual, 0) | expected_section_counts(
            offsets, section_by_pos, rule
        )
        assert actual == pytest.approx(expected) and row.n_tokens == len(offsets)


def test_token_spanning_fields_is_allocated_proportionally(spark, vocabulary):
    df = spark.createDataFrame([("th", None, "e")], "a string, b string, c string")
    text, sections = concat_fields_with_sections(["a", "b", "c"], separator="")
    counts_df = count_section_tokens(df, sections, vocabulary, "proportional", text)
    expected = [("a", 0, 2, 2 / 3, 1), ("b", 2, 2, 0.0, 0), ("c", 2, 3, 1 / 3, 1)]
    assert_rows_equal(counts_df.select(inline("section_tokens")), expected)


def test_null_sections_get_no_tokens(spark, vocabulary):
    rows = [("a b", None), ("a b", [None, ("open", 0, None), (None, -5, 1)])]
    df = spark.createDataFrame(
        rows, "text string, s array<struct<name:string,start:int,end:int>>"
    )
    counts_df = count_section_tokens(df, "s", vocabulary).select(
        "n_unassigned", "section_tokens.tokens"
    )
    assert collect_rows(counts_df) == [(2, []), (1, [0.0, 0.0, 1.0])]


def test_prose_splits_into_four_sections_that_sum_to_total_tokens(spark, sample_dir):
    docs_df = make_documents_df(
        spark, [(1, "Hi! There\nbody\nmore\nend"), (2, "One line")]
    )
    assert collect_rows(docs_df.select(prose_sections("text")["end"])) == [
        ([4, 10, 20, 23],),
        ([8] * 4,),
    ]
    totals_df = (
        jobs.section_token_counts(spark, sample_dir)
        .groupBy("doc_id")
        .sum("section_tokens")
    )
    assert_rows_equal(
        totals_df,
        jobs.bpe_round_trip(spark, sample_dir).select("doc_id", "n_tokens").collect(),
    )
