"""Entry points for the laboratory jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialframe.operators.skew import find_hot_keys
from trialframe.plans.laboratory import analysis
from trialframe.plans.laboratory.ancova import impute_locf, estimate_effects
from trialframe.plans.laboratory.liver import screen_liver_injury
from trialframe.plans.subjects.facts import SUBJECT_KEY
from trialframe.plans.terminology import ACTIVE_ARMS, PLACEBO
from trialframe.sources.tables import read_domains, write_report, write_table
from trialframe.workspace import generate_temp_path


def adlb_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the laboratory analysis table (ADLB) with baseline, change and visit windows.

    The baseline (``ablfl``) is a subject's last value for a test on or before the first dose date.
    ``anl01fl`` flags the value closest to week 8, 16 or 24 within each visit window. Ties go to
    the later record. Writes ``adlb``, and ``unusable`` for results without a matching subject or
    a test code.
    """
    output_dir = output_dir or generate_temp_path(spark, "adlb")
    lb, dm, ex = read_domains(spark, data_dir, "lb", "dm", "ex")
    hot_keys = find_hot_keys(lb, SUBJECT_KEY)
    identifiers = lb.select("rec_no", "studyid", "usubjid", "lbseq", "lbtestcd")
    rejected = analysis.find_rejected_results(identifiers, dm, hot_keys)
    write_report(
        rejected, f"{output_dir}/unusable", "results have no subject or no test code"
    )
    return write_table(analysis.build_adlb(lb, dm, ex, hot_keys), f"{output_dir}/adlb")


def lab_shift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects by baseline and worst post-baseline range, per actual arm and lab test.

    The worst range is 'BOTH' for a subject with low and high values, and either range is 'MISSING'
    if no value could be classified. ``pct`` is relative to the subjects tested in that arm.
    """
    return analysis.tabulate_shifts(_load_lab_results(spark, data_dir))


def lab_treatment_effect(
    spark: SparkSession,
    data_dir: str,
    active_arms: Sequence[str] = ACTIVE_ARMS,
    control_arm: str = PLACEBO,
) -> DataFrame:
    """Estimate each active arm's effect on laboratory change, adjusted for baseline and study.

    Fits one least-squares model per test, active arm and week (8, 16 or 24). Missed visits are
    imputed by last observation carried forward (LOCF) and counted in ``n_carried``.
    """
    return estimate_effects(
        impute_locf(_load_lab_results(spark, data_dir)), active_arms, control_arm
    )


def liver_injury_screen(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Screen treated subjects for possible drug-induced liver injury (Hy's law).

    Returns one row per subject with post-baseline liver results. Peaks are multiples of the upper
    limit of normal (ULN). ``signal_date`` is the first day with ALT or AST >= 3x ULN that is
    followed within ``within_days`` days by bilirubin >= 2x ULN (on ``bili_date``), while alkaline
    phosphatase stays below 2x ULN.
    """
    return screen_liver_injury(_load_lab_results(spark, data_dir), within_days)


def _load_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.enrich_lab_results(*read_domains(spark, data_dir, "lb", "dm", "ex"))
