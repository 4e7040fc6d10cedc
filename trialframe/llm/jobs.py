"""Report jobs that each run one operator on a directory's corpus tables with production parameters.

They return counts and digests instead of texts, so two runs or two corpora are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from trialframe.functions.basics import make_struct
from trialframe.llm.bpe import ByteLevelBpe
from trialframe.llm.decontamination import flag_contaminated
from trialframe.llm.html_extraction import extract_main_text
from trialframe.llm.licenses import NO_LICENSE, scan_licenses, train_classifier
from trialframe.llm.minhash import near_duplicate_groups
from trialframe.llm.quality import evaluate_quality
from trialframe.llm.quality_rules import MAX_REPEAT_PERCENT, MIN_WORDS
from trialframe.llm.substring_dedup import remove_repeated_words
from trialframe.llm.suffix_dedup import remove_repeated_bytes
from trialframe.llm.tasks import read_texts, with_struct_fields
from trialframe.llm.token_counts import count_section_tokens, prose_sections
from trialframe.sources.tables import read_table


def section_token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str = ""
) -> DataFrame:
    """Count the tokens in the opening, lead, body and closing of every document.

    Returns one row per document and section. A token that crosses a boundary is assigned to the
    section containing most of it.
    """
    docs = _read_documents(spark, data_dir)
    tokenizer = ByteLevelBpe.load(ranks_path)
    token_counts = count_section_tokens(
        docs, prose_sections("text"), tokenizer, "majority"
    )
    return token_counts.select("doc_id", "n_tokens", inline("section_tokens")).select(
        "doc_id",
        col("name").alias("section"),
        col("start").alias("start_char"),
        col("end").alias("end_char"),
        col("tokens").cast("long").alias("section_tokens"),
        "n_crossing",
        col("n_tokens").alias("document_tokens"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str = ""
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and bytes."""
    docs = _read_documents(spark, data_dir)
    tokenizer = ByteLevelBpe.load(ranks_path)
    return with_struct_fields(docs, tokenizer.round_trip("text")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document the smallest id in its near-duplicate group, using five-word shingles."""
    return near_duplicate_groups(_read_documents(spark, data_dir), threshold)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence families declared in each document, with scores for the most probable one."""
    docs = _read_documents(spark, data_dir)
    scanned = scan_licenses(docs, train_classifier(docs))
    by_probability = transform(
        "license_findings",
        lambda finding: make_struct(order=finding["probability"], found=finding),
    )
    top_finding = array_max(by_probability)["found"]
    return scanned.select(
        "doc_id",
        coalesce(top_finding["family"], lit(NO_LICENSE)).alias("license"),
        F.round(top_finding["probability"], 3).alias("probability"),
        F.round(top_finding["similarity"], 3).alias("template_similarity"),
        array_join("licenses", ",").alias("all_licenses"),
        size("license_findings").cast("long").alias("n_license_paragraphs"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, and count its code points."""
    pages = extract_main_text(
        read_texts(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_bytes(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """Deduplicate byte spans seen in earlier documents; report counts and a digest per document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), length).select(
        "doc_id",
        (F.length("kept_bytes") + _total_span_length("removed_spans")).alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Deduplicate word spans seen in earlier documents; report counts and a digest per document."""
    normalized_text = trim(regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_words(_read_documents(spark, data_dir), window).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and how much, each document is contaminated with benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    return flag_contaminated(_read_documents(spark, data_dir), benchmark).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive; these are never kept.
    """
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return evaluate_quality(_read_documents(spark, data_dir), measures=metrics).select(
        "doc_id",
        *metrics,
        ((n_words < MIN_WORDS) | is_repetitive).alias("base_failed"),
        "kept",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", "text"
    )


def _total_span_length(spans_column: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_column, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
