"""Filter, deduplicate, decontaminate and tokenise raw documents.

Each stage takes a Spark session, the previous stage's output, and the input directory. All stages
except the last preserve the input schema. Null and empty texts, duplicate rows, null ids and empty
tables are handled as documented by each stage's operator.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from trialframe.llm.bpe import ByteLevelBpe
from trialframe.llm.decontamination import drop_contaminated
from trialframe.llm.minhash import drop_near_duplicates
from trialframe.llm.quality import drop_low_quality
from trialframe.llm.suffix_dedup import deduplicate_text_bytes
from trialframe.llm.tasks import read_texts, text_or_empty, with_struct_fields
from trialframe.session import create_session
from trialframe.sources.tables import read_table, write_table
from trialframe.workspace import generate_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and update ``n_chars``.

    All rows are retained, even if their entire text is removed. Null text becomes an empty string.
    """
    deduplicated_df = deduplicate_text_bytes(docs, length=50)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"])
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and a decoding round-trip check for each ``doc_id``."""
    return with_struct_fields(docs, ByteLevelBpe.load().round_trip("text")).select(
        "doc_id",
        col("ids").alias("token_ids"),
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenise),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to ``output_dir/<stage name>`` and read back by the
    next stage. ``output_dir`` defaults to a new temporary directory in the shared workspace.
    """
    output_dir = output_dir or generate_temp_path(spark, "corpus")
    docs = read_texts(spark, sf_dir, "documents", "doc_id", "text")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents and benchmark tables"
    )
    parser.add_argument("output_dir", help="the folder for each stage's result")
    arguments = parser.parse_args()
    run_pipeline(
        create_session("corpus_pipeline"), arguments.data_dir, arguments.output_dir
    )
