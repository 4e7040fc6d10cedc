"""Treatment effects on laboratory change from baseline, adjusted for baseline and study (ANCOVA).

Fitting an intercept per study is equivalent to mean-centring each variable within its study. Each
model is therefore solved from six sums of squares and cross-products, and all tests, weeks and
arms are fitted in two aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    explode,
    greatest,
    lit,
    sqrt,
    try_element_at,
    when,
)

from trialframe.functions.numbers import is_finite
from trialframe.plans.laboratory.analysis import VISIT_WINDOWS, summarise_series
from trialframe.plans.subjects.facts import explode_arm_comparisons

# Arm and baseline are treated as collinear if the arm leaves at most this fraction of the baseline
# variance unexplained, since the remainder is floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12
_MODEL_KEYS = ("paramcd", "week", "comparison")


def impute_locf(results: DataFrame) -> DataFrame:
    """Return ``base`` and ``chg`` per subject, test and week.

    Missed visits are imputed by last observation carried forward (LOCF).
    """
    base = col("baseline.aval")
    eligible_visits = F.filter(
        "visits", lambda v: (v.avisitn <= col("week")) & is_finite(v.aval - base)
    )
    return (
        summarise_series(results)
        .withColumn("week", explode(lit([*VISIT_WINDOWS])))
        .withColumn("visit", try_element_at(eligible_visits, lit(-1)))
        .dropna(subset=["visit"])
        .select(
            "usubjid",
            "studyid",
            col("trta").alias("actarm"),
            "paramcd",
            "week",
            base.alias("base"),
            (col("visit.aval") - base).alias("chg"),
            (col("visit.avisitn") < col("week")).alias("carried"),
        )
    )


def estimate_effects(
    changes: DataFrame, active_arms: Sequence[str], control_arm: str
) -> DataFrame:
    """Estimate each active arm's effect versus control, pooling studies that have both arms.

    Estimates are null if the model has no residual degrees of freedom or no unique solution.
    """
    is_active = col("actarm") != control_arm
    n = count("*")
    variables = {"x": is_active.cast("double"), "b": col("base"), "y": col("chg")}
    study_aggregates = {
        "n_active": count_if(is_active),
        "n_placebo": count_if(~is_active),
        "n_carried": count_if("carried"),
    } | {
        left + right: n * covar_pop(variables[left], variables[right])
        for left, right in combinations_with_replacement(variables, 2)
    }
    pooled_sums = (
        explode_arm_comparisons(changes, active_arms, control_arm)
        .groupBy(*_MODEL_KEYS, "studyid")
        .agg(*[expr.alias(name) for name, expr in study_aggregates.items()])
        .where((col("n_active") > 0) & (col("n_placebo") > 0))
        .groupBy(*_MODEL_KEYS)
        .agg(
            n.alias("n_studies"),
            *[F.sum(name).alias(name) for name in study_aggregates],
        )
    )

    xx, xb, xy, bb, by, yy = map(col, ("xx", "xb", "xy", "bb", "by", "yy"))
    residual_dof = col("n_active") + col("n_placebo") - col("n_studies") - 2
    determinant = xx * bb - xb * xb
    determinant = when(
        (residual_dof >= 1) & (determinant > _COLLINEARITY_TOLERANCE * xx * bb),
        determinant,
    )
    effect = (xy * bb - by * xb) / determinant
    slope = (by * xx - xy * xb) / determinant
    residual_sum_squares = greatest(yy - effect * xy - slope * by, lit(0.0))
    return pooled_sums.select(
        "paramcd",
        "week",
        col("comparison").alias("actarm"),
        "n_active",
        "n_placebo",
        "n_carried",
        "n_studies",
        effect.alias("effect"),
        sqrt(residual_sum_squares * bb / (determinant * residual_dof)).alias(
            "std_error"
        ),
    )
