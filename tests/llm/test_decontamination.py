"""Tests for detecting verbatim and reparameterised leaks of synthetic benchmark items."""

import pytest

from tests.llm.corpora import make_documents_df, random_text
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import assert_scalable, get_query_plan
from tests.support.tables import read_rows
from trialframe.llm import jobs
from trialframe.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the old market every morning, and then {} walks another {} {} back along the"
    " river. How far has {} gone in all when {} finally gets home?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", 3, "miles", "Tom", 4, "miles", "Tom", "Tom")
SHORT_ITEM = "Who painted the Night Watch?"
NUMBERS_ITEM = "Continue 2 3 5 7 11 13 17 19 23 29 31 37 41"


@pytest.fixture
def benchmark(spark):
    items = [ITEM, SHORT_ITEM, NUMBERS_ITEM, "What is 2?", "", None]
    return spark.createDataFrame(
        [*enumerate(items), (0, ITEM)], "item_id long, text string"
    )


def test_flags_verbatim_and_reparameterised_leaks(spark, benchmark, at_scale):
    verbatim = (True, False)
    reparameterised = (True, True)
    clean = (False, False)
    cases = {
        f"{random_text(1, 50)} {ITEM}\n{random_text(2, 50)}": verbatim,
        ITEM.lower(): verbatim,
        ITEM.upper(): verbatim,
        ITEM.title(): verbatim,
        ITEM.replace(" ", " \n ").replace(",", ""): verbatim,
        " ".join(ITEM.split()[5:20]): verbatim,
        ITEM.replace("another", "further"): verbatim,
        f"Quiz: {SHORT_ITEM} Guess.": verbatim,
        NUMBERS_ITEM: verbatim,
        QUESTION_TEMPLATE.format(
            "Maria", 2.5, "km", "Maria", "1,200", "km", "Maria", "Maria"
        ): reparameterised,
        QUESTION_TEMPLATE.format(
            "Tom", 8, "miles", "Tom", 9, "miles", "Tom", "Tom"
        ): reparameterised,
        QUESTION_TEMPLATE.format("Ann", 1, "km", "Bob", 2, "feet", "Cyd", "Dee"): clean,
        " ".join(ITEM.split()[:10]): clean,
        "Who painted the Mona Lisa?": clean,
        "Scores " + " ".join(map(str, range(40))): clean,
        "What is 2?": clean,
        random_text(3, 500): clean,
        "": clean,
        None: clean,
    }
    flagged_df = flag_contaminated(
        make_documents_df(spark, list(enumerate(cases))), benchmark
    )
    assert {
        row.text: (row.contaminated, row.reparameterised)
        for row in flagged_df.collect()
    } == cases
    assert_scalable(flagged_df)
    assert "Arrow" not in get_query_plan(flagged_df)


def test_rows_with_duplicate_or_null_ids_are_matched_by_text(spark, benchmark):
    rows = [(None, ITEM), (None, "clean"), (1, ITEM), (1, ITEM), (1, "clean")]
    docs = make_documents_df(spark, rows)
    assert_rows_equal(
        drop_contaminated(docs, benchmark), [(None, "clean"), (1, "clean")]
    )
    leaks_df = find_leaks(docs, benchmark).select("doc_id", "item_id", "matched_words")
    assert_rows_equal(
        leaks_df, [(None, 0, len(ITEM.split())), (1, 0, len(ITEM.split()))]
    )
    assert_rows_equal(drop_contaminated(docs, benchmark.limit(0)), rows)


def test_repeated_leak_in_long_document_is_reported_once(spark, benchmark):
    leaks_df = find_leaks(
        make_documents_df(spark, [(1, f"{ITEM}\n" * 1500)]), benchmark
    )
    assert_rows_equal(
        leaks_df.select("item_id", "matched_words"), [(0, len(ITEM.split()))]
    )


def test_report_flags_only_documents_containing_benchmark_items(
    spark, larger_sample_dir
):
    items = [item["text"] for item in read_rows(larger_sample_dir, "benchmark")]
    docs = read_rows(larger_sample_dir, "documents")
    expected = {
        doc["doc_id"]: any(item in doc["text"] for item in items) for doc in docs
    }
    report_df = jobs.benchmark_leaks(spark, larger_sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(collect_rows(report_df)) == expected and any(expected.values())
