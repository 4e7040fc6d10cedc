"""Tests that every document operator preserves input rows and columns on edge-case tables."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import make_documents_df, random_text
from tests.support.compare import assert_rows_equal, collect_rows
from trialframe.llm.decontamination import drop_contaminated, flag_contaminated
from trialframe.llm.html_extraction import extract_main_text
from trialframe.llm.licenses import scan_licenses
from trialframe.llm.minhash import drop_near_duplicates
from trialframe.llm.quality import evaluate_quality
from trialframe.llm.substring_dedup import remove_repeated_words
from trialframe.llm.suffix_dedup import remove_repeated_bytes
from trialframe.llm.token_counts import count_section_tokens, prose_sections

ROWS = [(1, None), (2, ""), (None, None), (None, "x"), (3, "twice"), (3, "twice")]
ROWS += [(4, random_text(1, 400_000)), (5, "y" * 100_000)]
INTERNAL_COLUMN_NAMES = [
    *"_0 c0 c1 block source receiver words template key digest text_hash group a.b".split()
]

# Operators keyed by the name of a column that each one adds or uses.
OPERATORS = {
    "n_tokens": lambda docs, get_fixture: count_section_tokens(
        docs, prose_sections("text"), get_fixture("vocabulary")
    ),
    "ids": lambda docs, get_fixture: docs.withColumn(
        "ids", get_fixture("vocabulary").encode("text")
    ),
    "component_id": lambda docs, get_fixture: drop_near_duplicates(docs),
    "licenses": lambda docs, get_fixture: scan_licenses(
        docs, get_fixture("license_classifier")
    ),
    "kept_bytes": lambda docs, get_fixture: remove_repeated_bytes(docs),
    "n_words": lambda docs, get_fixture: remove_repeated_words(docs),
    "contaminated": lambda docs, get_fixture: flag_contaminated(
        docs, get_fixture("benchmark")
    ),
    "item_id": lambda docs, get_fixture: drop_contaminated(
        docs, get_fixture("benchmark")
    ),
    "kept": lambda docs, get_fixture: evaluate_quality(docs),
    "html": lambda docs, get_fixture: extract_main_text(
        docs.withColumn("html", docs.text)
    ),
}


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        [(None, random_text(2, 20)), (1, None)], "item_id long, text string"
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_handles_edge_case_rows_and_column_name_collisions(spark, request, added):
    values = [datetime(2020, 1, 1), Decimal("1.50"), ["a"], b"\xff", None, *range(20)]
    extra_columns = {
        name: lit(value) for name, value in zip(INTERNAL_COLUMN_NAMES, values)
    }
    docs = make_documents_df(spark, ROWS).withColumns(
        extra_columns | {added.upper(): lit("old")}
    )
    result_df = OPERATORS[added](docs, request.getfixturevalue)
    assert [name.lower() for name in result_df.columns].count(added) == 1
    input_indices = [
        result_df.columns.index(name) for name in ("doc_id", *INTERNAL_COLUMN_NAMES)
    ]
    assert_rows_equal(
        *(
            [[row[i] for i in input_indices] for row in collect_rows(df)]
            for df in (result_df, docs)
        )
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_output(spark, request, added):
    assert (
        OPERATORS[added](
            make_documents_df(spark, []), request.getfixturevalue
        ).collect()
        == []
    )
