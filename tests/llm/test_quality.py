"""Tests for text metrics, quality rules and cascade order. Spam and toxic texts are synthetic."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, random_text
from tests.support.compare import assert_rows_equal
from trialframe.llm import jobs
from trialframe.llm.quality import drop_low_quality, evaluate_quality, plan_cascade
from trialframe.llm.quality_rules import RULES, TextMetrics, QualityRule
from trialframe.sources.tables import read_table

CLEAN_TEXT = random_text(1, 60)
LOW_QUALITY_TEXTS = {
    "too_short": random_text(2, 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": f"{CLEAN_TEXT}\nmenu\nmenu\nmenu",
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "symbols": CLEAN_TEXT.replace(" ", " #"),
    "word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "shouting": CLEAN_TEXT.upper(),
    "only_bullets": "\n".join(f"• {random_text(n, 6)}" for n in range(10)),
    "cut_lines": "\n".join(f"{random_text(n, 6)}..." for n in range(10)),
    "placeholder_text": f"Lorem ipsum {CLEAN_TEXT}",
    "broken_encoding": CLEAN_TEXT.replace("e", "�"),
    "insults": f"You stupid, worthless clown! {CLEAN_TEXT}",
}


@settings(max_examples=300)
@given(
    st.text("ab#é😀\u00a0 \n\t\r")
    | st.lists(st.sampled_from("aab"), min_size=20).map(" ".join)
)
def test_metrics_match_reference_implementation(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [words[start : start + 8] for start in range(len(words) - 7)]
    repeated_positions = {
        n + i for n, w in enumerate(windows) if windows.count(w) > 1 for i in range(8)
    }
    metrics = TextMetrics(text.encode())
    assert (metrics.n_words, metrics.word_chars) == (len(words), len("".join(words)))
    assert (metrics.n_symbols, metrics.n_repeat_words) == (
        text.count("#"),
        len(repeated_positions),
    )
    assert metrics.n_dup_lines == sum(line in lines[:n] for n, line in enumerate(lines))


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert rule.rejects(TextMetrics(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not rule.rejects(TextMetrics(CLEAN_TEXT.encode()))
    assert rule.rejects(TextMetrics(b"")) == (rule.name == "too_short")


@pytest.mark.parametrize("sample_size", [0, 1000])
def test_rule_order_does_not_affect_results(spark, sample_size):
    docs = make_documents_df(
        spark,
        list(
            enumerate([CLEAN_TEXT, CLEAN_TEXT, None, "", *LOW_QUALITY_TEXTS.values()])
        ),
    )
    assert_rows_equal(
        drop_low_quality(docs, sample_size=sample_size),
        [(0, CLEAN_TEXT), (1, CLEAN_TEXT)],
    )


def test_cascade_orders_rules_by_rejection_rate_per_cost_and_short_circuits(spark):
    def with_delay(result: bool) -> bool:
        return sum(range(200_000)) > 0 and result

    rules = [
        QualityRule("dear and redundant", lambda m: with_delay(int(m.text) < 50)),
        QualityRule("dear", lambda m: with_delay(int(m.text) >= 90)),
        QualityRule("useless", lambda m: False),
        QualityRule("cheap", lambda m: int(m.text) < 50),
    ]
    docs = make_documents_df(spark, [(n, str(n)) for n in range(100)])
    plan = [(step.rule.name, step.rejection_rate) for step in plan_cascade(docs, rules)]
    assert plan == [
        ("cheap", 0.5),
        ("dear", 0.2),
        ("useless", 0),
        ("dear and redundant", 0),
    ]
    rejection_counts_df = evaluate_quality(docs, rules).groupBy("rejected_by").count()
    assert_rows_equal(rejection_counts_df, [("cheap", 50), ("dear", 10), (None, 40)])


def test_report_matches_sample_corpus_labels(spark, larger_sample_dir):
    labels_df = read_table(spark, larger_sample_dir, "labels")
    results = (
        jobs.quality_verdicts(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert not any(row.kept for row in results if row.base_failed or not row.quality)
    clean_counts = Counter(
        r.kept for r in results if r.quality and not r.toxic and not r.base_failed
    )
    assert clean_counts[True] >= 0.99 * clean_counts.total() > 100
