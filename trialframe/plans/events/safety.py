"""Safety tables: incidence of treatment-emergent adverse events (TEAEs) and arm comparisons.

A subject has a TEAE in a category if and only if their latest onset in that category is on or
after the first dose. Most tables therefore aggregate events to the latest onset before joining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    inline,
    lit,
    sqrt,
    try_divide,
    when,
)

from trialframe.functions.basics import make_struct
from trialframe.functions.codes import first_match
from trialframe.functions.dates import inclusive_day_count
from trialframe.functions.numbers import percent
from trialframe.functions.text import default_if_empty, is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.skew import (
    HotKeys,
    find_hot_keys,
    reduce_per_key,
    salted_join,
    repartition_by_keys,
)
from trialframe.plans.events.analysis import is_treatment_emergent, add_onset_date
from trialframe.plans.subjects.facts import (
    SUBJECT_KEY,
    explode_arm_comparisons,
    get_treated_subjects,
)
from trialframe.plans.terminology import (
    ACTIVE_ARMS,
    FATAL,
    PLACEBO,
    RELATED_CAUSALITIES,
    SEVERITIES,
)

# The standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96


def tabulate_incidence(ae: DataFrame, dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Count subjects and TEAEs per actual arm: overall, by body system, and by system and term."""
    treated = _get_treated_with_arm(dm, ex).select("usubjid", "actarm", "trtsdt")
    events = add_onset_date(ae).select(
        INPUT_ORDER_COLUMN, "usubjid", "aeseq", "aebodsys", "aedecod", "astdt"
    )
    body_system = default_if_empty("aebodsys", "UNCODED")
    term = default_if_empty("aedecod", "UNCODED")
    rollup_levels = [
        make_struct(row_kind="any", aebodsys="", aedecod=""),
        make_struct(row_kind="system", aebodsys=body_system, aedecod=""),
        make_struct(row_kind="term", aebodsys=body_system, aedecod=term),
    ]
    group_keys = ["actarm", "row_kind", "aebodsys", "aedecod"]
    n_rows = ae.count()

    def count_per_subject(records: DataFrame, hot_keys: HotKeys) -> DataFrame:
        subjects = (
            treated.where(hot_keys.is_hot)
            if hot_keys
            else repartition_by_keys(treated, *SUBJECT_KEY, n_rows=n_rows)
        )
        return (
            salted_join(
                records, subjects.hint("shuffle_hash"), SUBJECT_KEY, "inner", hot_keys
            )
            .where(is_treatment_emergent())
            .select("actarm", "usubjid", "aeseq", inline(array(*rollup_levels)))
            .distinct()
            .groupBy(*group_keys, "usubjid")
            .agg(count("*").alias("n_events"))
        )

    counts = (
        reduce_per_key(
            events, find_hot_keys(ae, SUBJECT_KEY), n_rows, count_per_subject
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("n_subjects"), F.sum("n_events").alias("n_events"))
    )
    arm_sizes = treated.groupBy("actarm").agg(count("*").alias("n_treated"))
    return counts.join(arm_sizes, "actarm").withColumn(
        "pct", percent("n_subjects", "n_treated")
    )


def tabulate_overview(ae: DataFrame, dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Count treated subjects with a TEAE in each category, per study and actual arm."""
    is_serious = col("aeser") == "Y"
    is_related = col("aerel").isin(*RELATED_CAUSALITIES)
    categories = {
        "n_any": lit(True),
        "n_serious": is_serious,
        "n_severe": col("aesev") == SEVERITIES[-1],
        "n_related": is_related,
        "n_fatal": col("aeout") == FATAL,
        "n_serious_related": is_serious & is_related,
    }
    return (
        _get_treated_with_arm(dm, ex)
        .dropna(subset=["studyid"])
        .join(_get_latest_onsets(ae, SUBJECT_KEY, categories), "usubjid", "left")
        .groupBy("studyid", "actarm")
        .agg(
            count("*").alias("n_treated"),
            *[count_if(is_treatment_emergent(name)).alias(name) for name in categories],
        )
    )


def tabulate_worst_severity(ae: DataFrame, dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Count each subject once at their worst TEAE severity, per actual arm and term."""
    severity_conditions = {
        f"n_{name.lower()}": col("aesev") == name for name in SEVERITIES
    }
    categories = {"n_unknown": lit(True)} | severity_conditions
    worst_severity = first_match(
        (is_treatment_emergent(name), name) for name in reversed(categories)
    )
    return (
        _get_latest_onsets(
            ae.where(is_non_empty("aedecod")), ["usubjid", "aedecod"], categories
        )
        .join(_get_treated_with_arm(dm, ex), "usubjid")
        .where(is_treatment_emergent("n_unknown"))
        .select("actarm", "aedecod", worst_severity.alias("worst"))
        .groupBy("actarm", "aedecod")
        .agg(
            count("*").alias("n_subjects"),
            *[
                count_if(col("worst") == name).alias(name)
                for name in [*severity_conditions, "n_unknown"]
            ],
        )
    )


def tabulate_rates(ae: DataFrame, dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Compute the incidence rate per 100 subject-years at risk, by actual arm and term.

    Time at risk is the arm's total exposure minus the days after each affected subject's first
    onset, which avoids a cross join of subjects and terms.
    """
    exposed = (
        _get_treated_with_arm(dm, ex)
        .where(col("trtedt") >= col("trtsdt"))
        .select("usubjid", "actarm", "trtsdt", "trtedt")
    )
    events = add_onset_date(ae.where(is_non_empty("aedecod")))
    affected = (
        salted_join(events, exposed, SUBJECT_KEY, "inner")
        .where(col("astdt").between(col("trtsdt"), col("trtedt")))
        .groupBy("actarm", "aedecod", "usubjid")
        .agg(F.max(datediff("trtedt", "astdt")).alias("days_after"))
        .groupBy("actarm", "aedecod")
        .agg(count("*").alias("n_subjects"), F.sum("days_after").alias("days_after"))
    )
    arm_exposure = exposed.groupBy("actarm").agg(
        F.sum(inclusive_day_count("trtsdt", "trtedt")).alias("days")
    )
    days_at_risk = col("days") - col("days_after")
    return affected.join(arm_exposure, "actarm").select(
        "actarm",
        "aedecod",
        "n_subjects",
        days_at_risk.alias("days_at_risk"),
        (100 * 365.25 * col("n_subjects") / days_at_risk).alias("rate"),
    )


def estimate_risk_ratios(
    ae: DataFrame,
    dm: DataFrame,
    ex: DataFrame,
    active_arms: Sequence[str] = ACTIVE_ARMS,
    control_arm: str = PLACEBO,
) -> DataFrame:
    """Estimate the Mantel-Haenszel risk ratio of each active arm versus control, per term.

    Estimates are stratified by study, and the confidence interval uses the Greenland-Robins
    variance. A study contributes to a comparison only if it has treated subjects in both arms.
    """
    is_control = col("actarm") == control_arm
    treated = get_treated_subjects(dm, ex)

    def count_by_arm(
        subjects: DataFrame, group_keys: list[str], active_col: str, control_col: str
    ) -> DataFrame:
        return (
            explode_arm_comparisons(subjects, active_arms, control_arm)
            .groupBy("studyid", "comparison", *group_keys)
            .agg(
                count_if(~is_control).alias(active_col),
                count_if(is_control).alias(control_col),
            )
        )

    affected = (
        _get_latest_onsets(
            ae.where(is_non_empty("aedecod")),
            ["usubjid", "aedecod"],
            {"any": lit(True)},
        )
        .join(treated, "usubjid")
        .where(is_treatment_emergent("any"))
    )
    a, c, n1, n0 = (col(name).cast("double") for name in ("a", "c", "n1", "n0"))
    strata = count_by_arm(treated, [], "n1", "n0").where((n1 > 0) & (n0 > 0))
    pooled_sums = (
        count_by_arm(affected, ["aedecod"], "a", "c")
        .join(strata, ["studyid", "comparison"])
        .groupBy(col("comparison").alias("actarm"), "aedecod")
        .agg(
            F.sum("a").alias("n_active"),
            F.sum("c").alias("n_placebo"),
            F.sum(a * n0 / (n1 + n0)).alias("r"),
            F.sum(c * n1 / (n1 + n0)).alias("s"),
            F.sum((a * n1 * (n0 - c) + c * n0 * (n1 - a)) / (n1 + n0) ** 2).alias("p"),
        )
    )
    risk_ratio = try_divide("r", "s")
    ci_factor = exp(Z_95 * sqrt(try_divide("p", col("r") * col("s"))))
    return pooled_sums.select(
        "actarm",
        "aedecod",
        "n_active",
        "n_placebo",
        risk_ratio.alias("risk_ratio"),
        (risk_ratio / ci_factor).alias("ci_low"),
        (risk_ratio * ci_factor).alias("ci_high"),
    )


def _get_treated_with_arm(dm: DataFrame, ex: DataFrame) -> DataFrame:
    return get_treated_subjects(dm, ex).dropna(subset=["actarm"])


def _get_latest_onsets(
    ae: DataFrame, keys: Sequence[str], categories: dict[str, Column]
) -> DataFrame:
    latest_onsets = [
        F.max(when(condition, col("astdt"))).alias(name)
        for name, condition in categories.items()
    ]
    return add_onset_date(ae).groupBy(*keys).agg(*latest_onsets)
