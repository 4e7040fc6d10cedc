"""Per-study adverse event analysis, computed directly from the delivered transport files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trialframe.operators.reshape import union_with_source
from trialframe.plans.events.frequencies import (
    count_merged,
    count_severities,
    count_top_terms,
)
from trialframe.plans.transport.folders import StudyFolders
from trialframe.workspace import checkpoint

REQUIRED_COLUMNS = {"ae": ("usubjid", "aesev", "aedecod"), "dm": ("usubjid", "actarm")}


def analyse_events(folders: StudyFolders, studies: DataFrame, k: int) -> DataFrame:
    """Count each study's records by severity, and by arm for its ``k`` most frequent terms."""
    ae, dm = (
        folders.read(studies, dataset, columns)
        for dataset, columns in REQUIRED_COLUMNS.items()
    )
    counts = checkpoint(count_merged(ae, dm, ["aesev", "aedecod"], within=["folder"]))
    severities = count_severities(counts, within=["folder"]).withColumn(
        "actarm", lit("")
    )
    top_terms = count_top_terms(counts, k, within=["folder"])
    reports = {
        "severity": severities.withColumnRenamed("aesev", "category"),
        "top_terms": top_terms.withColumnRenamed("aedecod", "category"),
    }
    return union_with_source(reports, "report").select(
        "folder", "report", "category", "actarm", "n"
    )
