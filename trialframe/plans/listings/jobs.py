"""Entry points for the record-level jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc_nulls_last

from trialframe.errors import DataError
from trialframe.functions.dates import (
    complete_date,
    date_precision,
    parse_date,
    parse_datetime,
)
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.columns import (
    decode_binary_columns,
    rename_columns,
    undecodable_rows,
)
from trialframe.operators.keys import MAX_ERROR_EXAMPLES, keep_first_per_key
from trialframe.operators.ordering import add_row_numbers
from trialframe.plans.listings.timeline import build_timeline
from trialframe.sources.csv import read_csv, write_csv
from trialframe.sources.tables import (
    read_domain,
    read_domains,
    read_table,
    write_report,
)
from trialframe.workspace import generate_temp_path

DEFAULT_RENAMES = MappingProxyType(
    {"actarm": "arm", "arm": "trt01p", "racecat": "race", "country": "region"}
)


def decode_byte_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "ae_undecoded",
    strict: bool = False,
) -> DataFrame:
    """Decode every binary column of a table as strict UTF-8.

    Rows that cannot be decoded are never repaired. They are written to ``quarantine`` with their
    raw bytes and the names of the failing columns, or raise ``DataError`` if ``strict`` is set.
    """
    output_dir = output_dir or generate_temp_path(spark, "decoded")
    raw = read_table(spark, data_dir, table)
    invalid = undecodable_rows(raw)
    if strict and (examples := invalid.take(MAX_ERROR_EXAMPLES)):
        raise DataError(f"{table} holds bytes that are not UTF-8, such as {examples}")
    write_report(invalid, f"{output_dir}/quarantine", "rows are not valid UTF-8")
    return decode_binary_columns(raw)


def parse_partial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-precision onset date strings, preserving times and imputing partial dates.

    Returns one row per event. ``strict_date`` requires a full date, ``completed_date`` imputes the
    first day of the month or year, and ``date_precision`` gives the precision of the input.
    """
    return read_domain(spark, data_dir, "ae").select(
        INPUT_ORDER_COLUMN,
        "aestdtc",
        date_precision("aestdtc").alias("date_precision"),
        parse_date("aestdtc").alias("strict_date"),
        complete_date("aestdtc").alias("completed_date"),
        parse_datetime("aestdtc").alias("onset_time"),
    )


def rename_and_fill(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = ("rec_no", "usubjid", "sex", "race", "arm", "actarm"),
    renames: Mapping[str, str] = DEFAULT_RENAMES,
    fill_value: str | None = "UNKNOWN",
) -> DataFrame:
    """Rename demographics columns simultaneously and fill nulls in the target columns.

    Column names can be swapped, missing columns are ignored, and empty strings are not filled.
    """
    return rename_columns(
        read_domain(spark, data_dir, "dm").select(*keep), renames, fill_value
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dosing records, keeping the entire first row for each key.

    The key is the subject ID and sequence number. ``n_dropped`` counts the duplicates removed.
    """
    ex = read_domain(spark, data_dir, "ex").drop("domain", "loaded_at")
    return keep_first_per_key(ex, ["usubjid", "exseq"], n_dropped=count("*") - 1)


def sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full disposition listing sorted by date descending, with row numbers.

    Null dates sort last and ties keep their input order.
    """
    listing = read_domain(spark, data_dir, "ds").select(
        INPUT_ORDER_COLUMN,
        "usubjid",
        "dscat",
        "dsdecod",
        parse_date("dsstdtc").alias("eosdt"),
    )
    return add_row_numbers(
        listing, [desc_nulls_last("eosdt"), INPUT_ORDER_COLUMN], "line_no"
    )


def subject_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine dosing, adverse event and disposition records into one timeline per subject.

    The timeline is the basis for patient profiles. Each entry includes its study day and the
    number of days since the previous entry.
    """
    return build_timeline(*read_domains(spark, data_dir, "ex", "ae", "ds"))


def ds_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the disposition table with its parsed date to ``ds_csv``, and read it back.

    Returning the exported data lets callers verify that the CSV round trip is lossless.
    """
    path = f"{output_dir or generate_temp_path(spark, 'ds-export')}/ds_csv"
    ds = read_domain(spark, data_dir, "ds").drop("loaded_at")
    export_df = ds.withColumn("eosdt", parse_date("dsstdtc"))
    write_csv(export_df, path)
    return read_csv(spark, path, export_df.schema)
