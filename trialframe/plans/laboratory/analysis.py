"""The laboratory analysis table (ADLB) and reference range shift tables.

Baseline and visit records are selected by aggregation, so a subject's results are never sorted in
a single task, even when the data is skewed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    struct,
    when,
)

from trialframe.functions.codes import bin_numeric, first_match, yes_no
from trialframe.functions.dates import parse_date, study_day
from trialframe.functions.numbers import nan_to_null, percent
from trialframe.functions.text import is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.skew import HotKeys, find_hot_keys, salted_join
from trialframe.plans.subjects import facts

LOW, NORMAL, HIGH = "LOW", "NORMAL", "HIGH"
MISSING = "MISSING"

# Analysis visit week -> last study day of its window. The first window starts on day 2.
VISIT_WINDOWS = {8: 84, 16: 140, 24: math.inf}

SERIES_KEYS = ("usubjid", "paramcd")


def is_post_baseline() -> Column:
    """Return whether a result was collected after the day of the first dose."""
    return col("ady") > 1


def enrich_lab_results(
    lb: DataFrame, dm: DataFrame, ex: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the arm, study day, analysis visit and reference range indicator to lab results.

    Results without a test code or a matching subject are dropped.
    """
    value, lower_limit, upper_limit = map(
        nan_to_null, ("lbstresn", "lbstnrlo", "lbstnrhi")
    )
    is_classifiable = value.isNotNull() & coalesce(lower_limit, upper_limit).isNotNull()
    range_indicator = first_match(
        [
            (value < lower_limit, LOW),
            (value > upper_limit, HIGH),
            (is_classifiable, NORMAL),
        ]
    )
    results = lb.where(is_non_empty("lbtestcd")).select(
        INPUT_ORDER_COLUMN,
        "usubjid",
        col("lbtestcd").alias("paramcd"),
        parse_date("lbdtc").alias("adt"),
        value.alias("aval"),
        upper_limit.alias("anrhi"),
        range_indicator.alias("anrind"),
    )
    subjects = (
        facts.get_unique_subjects(dm)
        .join(facts.derive_treatment_dates(ex), "usubjid", "left")
        .select("usubjid", "studyid", col("actarm").alias("trta"), "trtsdt")
    )
    return (
        salted_join(results, subjects, facts.SUBJECT_KEY, "inner", hot_keys)
        .withColumn("ady", study_day("adt", "trtsdt"))
        .withColumn(
            "avisitn",
            bin_numeric("ady", [2, *VISIT_WINDOWS.values()], [*VISIT_WINDOWS]),
        )
    )


def summarise_series(results: DataFrame) -> DataFrame:
    """Aggregate results that have a value and a study day to one row per subject and test.

    Each row holds the ``baseline`` result, the result selected for each analysis visit
    (``visits``) and the distinct post-baseline range indicators (``later_ranges``).
    """
    day = col("ady")

    def select_top_result(condition: Column, priority: Column) -> Column:
        result = struct(
            priority.alias("merit"), INPUT_ORDER_COLUMN, "avisitn", "aval", "anrind"
        )
        return F.max(when(condition, result))

    visits = [
        select_top_result(col("avisitn") == week, -F.abs(day - 7 * week))
        for week in VISIT_WINDOWS
    ]
    return (
        results.dropna(subset=["aval", "ady"])
        .groupBy(*SERIES_KEYS, "studyid", "trta")
        .agg(
            select_top_result(~is_post_baseline(), day).alias("baseline"),
            array_compact(array(*visits)).alias("visits"),
            collect_set(when(is_post_baseline(), col("anrind"))).alias("later_ranges"),
        )
    )


def build_adlb(
    lb: DataFrame, dm: DataFrame, ex: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build ADLB: one row per result, with baseline, change from baseline and record flags."""
    if hot_keys is None:
        hot_keys = find_hot_keys(lb, facts.SUBJECT_KEY)
    results = enrich_lab_results(lb, dm, ex, hot_keys)
    series = summarise_series(results).select(*SERIES_KEYS, "baseline", "visits")
    baseline = col("baseline")
    rec_no = col(INPUT_ORDER_COLUMN)
    return salted_join(results, series, SERIES_KEYS, hot=hot_keys).select(
        INPUT_ORDER_COLUMN,
        "usubjid",
        "trta",
        "paramcd",
        "adt",
        "ady",
        "avisitn",
        "aval",
        "anrind",
        yes_no(baseline[INPUT_ORDER_COLUMN] == rec_no).alias("ablfl"),
        baseline.aval.alias("base"),
        baseline.anrind.alias("bnrind"),
        when(is_post_baseline(), col("aval") - baseline.aval).alias("chg"),
        yes_no(array_contains(col("visits")[INPUT_ORDER_COLUMN], rec_no)).alias(
            "anl01fl"
        ),
    )


def find_rejected_results(
    lb: DataFrame, dm: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the results excluded from ADLB, with the rejection reason in ``problem``."""
    subjects = facts.get_unique_subjects(dm.select("usubjid")).withColumn(
        "_known", lit(True)
    )
    reason = first_match(
        [(isnull("_known"), "no_subject"), (~is_non_empty("lbtestcd"), "no_test")]
    )
    return (
        salted_join(lb, subjects, facts.SUBJECT_KEY, hot=hot_keys)
        .select(*lb.columns, reason.alias("problem"))
        .dropna(subset=["problem"])
    )


def tabulate_shifts(results: DataFrame) -> DataFrame:
    """Count subjects by baseline and worst post-baseline range, per arm and test.

    Expects the output of :func:`enrich_lab_results`.
    """
    has_low, has_high, has_normal = (
        array_contains("later_ranges", name) for name in (LOW, HIGH, NORMAL)
    )
    worst_range = first_match(
        [
            (has_low & has_high, "BOTH"),
            (has_low, LOW),
            (has_high, HIGH),
            (has_normal, NORMAL),
        ],
        MISSING,
    )
    return (
        summarise_series(results.dropna(subset=["trta"]))
        .groupBy(
            col("trta").alias("actarm"),
            col("paramcd").alias("lbtestcd"),
            coalesce("baseline.anrind", lit(MISSING)).alias("baseline_range"),
            worst_range.alias("worst_range"),
        )
        .agg(count("*").alias("n_subjects"))
        .withColumn(
            "n_tested",
            F.sum("n_subjects").over(Window.partitionBy("actarm", "lbtestcd")),
        )
        .withColumn("pct", percent("n_subjects", "n_tested"))
    )
