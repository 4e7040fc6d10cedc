"""Retention analysis for treated subjects: Kaplan-Meier curves and log-rank tests.

Subjects are aggregated by day first, so window functions never run over subject-level rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    product,
    try_divide,
    when,
)

from trialframe.functions.dates import inclusive_day_count
from trialframe.plans.subjects import facts
from trialframe.plans.terminology import ACTIVE_ARMS, DISCONTINUED, PLACEBO

# Chi-square values below this are floating-point error and are reported as zero.
_ZERO_TOLERANCE = 1e-12


def derive_follow_up(dm: DataFrame, ex: DataFrame, ds: DataFrame) -> DataFrame:
    """Return treated subjects with their follow-up time in days (``day_no``) and a dropout flag.

    Follow-up runs from the first dose to the final event date, falling back to the last dose.
    """
    dropped_out = col("eosdt").isNotNull() & (col("eosstt") == DISCONTINUED)
    return (
        facts.get_treated_subjects(dm, ex)
        .join(facts.get_final_events(ds), "usubjid", "left")
        .withColumns(facts.derive_end_of_study_columns())
        .select(
            *dm.columns,
            inclusive_day_count("trtsdt", coalesce("eosdt", "trtedt")).alias("day_no"),
            dropped_out.alias("dropout"),
        )
        .where(col("day_no") >= 1)
    )


def count_at_risk(daily_count: Column | str, strata: Sequence[str]) -> Column:
    """Sum ``daily_count`` over the risk set: the current and all later days in the stratum."""
    return F.sum(daily_count).over(Window.partitionBy(*strata).orderBy(desc("day_no")))


def kaplan_meier(follow_up_df: DataFrame, by: str = "actarm") -> DataFrame:
    """Estimate each group's survival probability on every day with a dropout or censoring."""
    survival_factor = 1 - col("n_dropouts") / col("n_at_risk")
    return (
        follow_up_df.dropna(subset=[by])
        .groupBy(by, "day_no")
        .agg(count("*").alias("n_ending"), count_if("dropout").alias("n_dropouts"))
        .select(
            by,
            "day_no",
            count_at_risk("n_ending", [by]).alias("n_at_risk"),
            "n_dropouts",
            (col("n_ending") - col("n_dropouts")).alias("n_censored"),
        )
        .withColumn(
            "survival",
            product(survival_factor).over(Window.partitionBy(by).orderBy("day_no")),
        )
    )


def log_rank(
    follow_up_df: DataFrame,
    active_arms: Sequence[str] = ACTIVE_ARMS,
    control_arm: str = PLACEBO,
) -> DataFrame:
    """Run a log-rank test of dropout for each active arm against control, per study with both."""
    strata = ["studyid", "comparison"]
    is_active = col("actarm") != control_arm
    daily_counts_df = (
        facts.explode_arm_comparisons(follow_up_df, active_arms, control_arm)
        .groupBy(*strata, "day_no")
        .agg(
            count("*").alias("ending"),
            count_if(is_active).alias("ending_active"),
            count_if("dropout").alias("dropouts"),
            count_if(is_active & col("dropout")).alias("dropouts_active"),
        )
        .withColumns(
            {
                "n": count_at_risk("ending", strata),
                "n1": count_at_risk("ending_active", strata),
            }
        )
    )
    n = col("n")
    dropouts = col("dropouts")
    p_active = col("n1") / col("n")
    variance = (
        dropouts * p_active * (1 - p_active) * (n - dropouts) / greatest(n - 1, lit(1))
    )
    chi_square = try_divide((col("observed") - col("expected")) ** 2, col("variance"))
    return (
        daily_counts_df.groupBy("studyid", col("comparison").alias("actarm"))
        .agg(
            F.sum("dropouts_active").alias("observed"),
            F.sum(dropouts * p_active).alias("expected"),
            F.sum(variance).alias("variance"),
            F.sum("ending_active")
            .between(1, F.sum("ending") - 1)
            .alias("has_both_arms"),
        )
        .where("has_both_arms")
        .drop("has_both_arms")
        .withColumn(
            "chi_square", when(chi_square < _ZERO_TOLERANCE, 0.0).otherwise(chi_square)
        )
    )
