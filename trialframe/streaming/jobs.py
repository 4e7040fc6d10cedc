"""Entry points for the streaming jobs.

Each job processes the files that have arrived since its last run with the same ``output_dir``,
updates its output table there, and returns that table. Rerun a job to resume from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialframe.plans.subjects.facts import get_unique_subjects
from trialframe.sources.tables import read_domain, create_large_value_session
from trialframe.streaming import monitors
from trialframe.streaming.ingest import IngestedFiles
from trialframe.streaming.runner import (
    TableSink,
    load_or_create_hot_salts,
    read_feed,
    run_available_now,
)
from trialframe.streaming.severity import SeverityCounts
from trialframe.workspace import checkpoint, generate_temp_path


def stream_xpt_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest XPT files, quarantine invalid ones, and return the ingestion log.

    A later valid file fully overwrites its dataset, while an invalid one leaves it unchanged.
    Read the records with ``IngestedFiles(spark, output_dir).table(folder, file_name)``.
    """
    sink = IngestedFiles(spark, output_dir or generate_temp_path(spark, "xpt-ingest"))
    xpt_files = read_feed(create_large_value_session(spark), data_dir, "xpt_files")
    return run_available_now(xpt_files, sink, sink.path, "append")


def stream_severity_by_arm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of adverse event records by study, actual arm and severity.

    Demographics is read once per run. Events with no matching subject go to ``quarantine``.
    """
    output_dir = output_dir or generate_temp_path(spark, "severity-stream")
    dm = read_domain(spark, data_dir, "dm").select("usubjid", "studyid", "actarm")
    sink = SeverityCounts(checkpoint(get_unique_subjects(dm)), output_dir)
    return run_available_now(
        read_feed(spark, data_dir, "sdtm_ae"), sink, output_dir, "append"
    )


def stream_ae_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate adverse event records, dropping resent rows but keeping corrections.

    Rows are duplicates if they differ only in record number and load time, regardless of how far
    apart they arrive.
    """
    new_records = monitors.deduplicate_records(read_feed(spark, data_dir, "sdtm_ae"))
    output_dir = output_dir or generate_temp_path(spark, "dedupe-stream")
    sink = TableSink(spark, f"{output_dir}/events")
    return run_available_now(new_records, sink, output_dir, "update")


def stream_end_of_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each subject's end-of-study status, handling late and out-of-order records.

    Uses the same derivation as ADSL, so a late record with an older date has no effect.
    """
    status = monitors.derive_end_of_study_status(read_feed(spark, data_dir, "sdtm_ds"))
    output_dir = output_dir or generate_temp_path(spark, "status-stream")
    sink = TableSink(spark, f"{output_dir}/status", keys=["usubjid"])
    return run_available_now(status, sink, output_dir, "update")


def stream_serious_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: int = 4,
    late_after_days: int = 15,
) -> DataFrame:
    """Count serious events per study in sliding windows over onset date, including late reports.

    Returns one row per study and window with at least one serious event. ``n_late_serious`` counts
    serious events that arrived more than ``late_after_days`` (the reporting deadline) after onset.
    """
    ae = read_feed(spark, data_dir, "sdtm_ae")
    window_counts = monitors.count_serious_event_windows(ae, weeks, late_after_days)
    output_dir = output_dir or generate_temp_path(spark, "serious-stream")
    sink = TableSink(spark, f"{output_dir}/windows", keys=["studyid", "window_start"])
    return run_available_now(window_counts, sink, output_dir, "update")


def stream_withdrawal_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_days_before: int = 30,
    salts: int = 8,
) -> DataFrame:
    """Join withdrawals and deaths to preceding adverse events, regardless of arrival order.

    ``salts`` is the number of salt buckets for the events of one subject and month. Subjects
    detected as hot keys on the first run get more, in proportion to the shuffle partition count.
    """
    ds, ae = (read_feed(spark, data_dir, name) for name in ("sdtm_ds", "sdtm_ae"))
    output_dir = output_dir or generate_temp_path(spark, "exit-stream")
    hot_salts = load_or_create_hot_salts(
        spark, data_dir, "sdtm_ae", ["usubjid"], f"{output_dir}/salts"
    )
    pairs = monitors.match_withdrawals(ds, ae, max_days_before, salts, hot_salts)
    return run_available_now(
        pairs, TableSink(spark, f"{output_dir}/pairs"), output_dir, "append"
    )
