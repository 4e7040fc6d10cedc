"""Entry points for the dosing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialframe.plans.exposure import dosing
from trialframe.sources.tables import read_domain, read_domains


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each subject's days dosed and cumulative dose without double-counting overlaps.

    Open-ended and reversed intervals are ignored. Where records overlap, the later one in input
    order is treated as a correction and takes precedence.
    """
    return dosing.summarise_exposure(read_domain(spark, data_dir, "ex"))


def exposure_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each study's extent-of-exposure table: days dosed and dose by actual arm.

    Returns one row of summary statistics per study, arm and measure, covering subjects with at
    least one dosed day.
    """
    return dosing.tabulate_exposure(*read_domains(spark, data_dir, "dm", "ex"))


def dosing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every dosing interruption with its dates and duration.

    Returns one row per subject and gap between dosing intervals, for compliance review.
    """
    return dosing.find_dosing_gaps(read_domain(spark, data_dir, "ex"))


def subjects_on_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily treatment starts, cumulative starts and subjects on treatment for each study.

    Returns one row per study and calendar day. A subject is on treatment from first to last dose.
    """
    return dosing.count_daily_treatment(*read_domains(spark, data_dir, "dm", "ex"))
