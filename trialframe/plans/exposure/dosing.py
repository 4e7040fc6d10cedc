"""Derivations from dosing intervals, which may overlap, nest, have gaps or be corrected later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
)

from trialframe.functions.dates import inclusive_day_count, parse_date
from trialframe.functions.numbers import nan_to_null
from trialframe.functions.text import is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.intervals import (
    resolve_overlaps,
    find_gaps,
    first_date_in_bitmask,
    last_date_in_bitmask,
)
from trialframe.operators.statistics import describe
from trialframe.plans.subjects.facts import (
    SUBJECT_KEY,
    get_treated_subjects,
    get_unique_subjects,
)


def get_dosing_intervals(ex: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date``, keeping rows with a subject ID and a valid interval."""
    return (
        ex.where(is_non_empty("usubjid"))
        .withColumns(
            {"start_date": parse_date("exstdtc"), "end_date": parse_date("exendtc")}
        )
        .where(col("start_date") <= col("end_date"))
    )


def summarise_exposure(ex: DataFrame) -> DataFrame:
    """Compute days dosed and cumulative dose per subject.

    Where intervals overlap, the last record in input order takes precedence.
    """
    dose = coalesce(nan_to_null("exdose"), lit(0.0)).alias("dose")
    n_days = bit_count("days") * col("n_pages")
    return (
        resolve_overlaps(
            get_dosing_intervals(ex), SUBJECT_KEY, struct(INPUT_ORDER_COLUMN, dose)
        )
        .groupBy("usubjid")
        .agg(
            F.min(first_date_in_bitmask("page", "days")).alias("first_day"),
            F.max(last_date_in_bitmask(col("page") + col("n_pages") - 1, "days")).alias(
                "last_day"
            ),
            F.sum(n_days).alias("dosed_days"),
            F.sum(n_days * col("winner.dose")).alias("total_dose"),
        )
        .withColumn("mean_daily_dose", col("total_dose") / col("dosed_days"))
    )


def find_dosing_gaps(ex: DataFrame) -> DataFrame:
    """Return the gaps between each subject's dosing intervals, with their length in days."""
    gaps = find_gaps(get_dosing_intervals(ex), SUBJECT_KEY)
    return gaps.withColumn("gap_days", inclusive_day_count("gap_start", "gap_end"))


def count_daily_treatment(dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Count new starts, cumulative starts and subjects on treatment per study and calendar day.

    Uses running totals of daily start and end counts, so the cost is O(subjects + days) rather
    than O(subjects * days).
    """
    treatment_periods = (
        get_treated_subjects(dm, ex)
        .dropna(subset=["studyid"])
        .select("studyid", "trtsdt", greatest("trtsdt", "trtedt").alias("trtedt"))
    )
    is_start = col("edge") == "trtsdt"
    study_window = Window.partitionBy("studyid").orderBy("day")
    daily_changes = (
        treatment_periods.unpivot("studyid", None, "edge", "day")
        .groupBy("studyid", "day")
        .agg(count_if(is_start).alias("started"), count_if(~is_start).alias("ended"))
        .withColumns(
            {
                "n_started_total": F.sum("started").over(study_window),
                "staying": F.sum(col("started") - col("ended")).over(study_window),
                "quiet_days": datediff(lead("day").over(study_window), "day") - 1,
            }
        )
    )
    day_offsets = sequence(lit(0), coalesce("quiet_days", lit(0)))
    is_change_day = (col("offset") == 0).cast("int")
    return daily_changes.withColumn("offset", explode(day_offsets)).select(
        "studyid",
        date_add("day", col("offset")).alias("on_date"),
        (col("started") * is_change_day).alias("n_started"),
        "n_started_total",
        (col("staying") + col("ended") * is_change_day).alias("n_on_treatment"),
    )


def tabulate_exposure(dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Summarise days dosed, cumulative dose and mean daily dose per study and actual arm."""
    group_keys = ["studyid", "actarm"]
    measures = (
        get_unique_subjects(dm)
        .dropna(subset=group_keys)
        .join(summarise_exposure(ex), "usubjid")
        .unpivot(
            group_keys,
            ["dosed_days", "total_dose", "mean_daily_dose"],
            "variable_name",
            "value",
        )
    )
    return describe(measures, "value", [*group_keys, "variable_name"])
