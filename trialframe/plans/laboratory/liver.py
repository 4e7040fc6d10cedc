"""Screening for drug-induced liver injury using Hy's law."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    struct,
    try_divide,
    when,
)

from trialframe.plans.laboratory.analysis import is_post_baseline

# Test codes and elevation thresholds per group, as multiples of the upper limit of normal (ULN).
LIVER_TESTS = {"enzyme": ("ALT", "AST"), "bili": ("BILI",), "alp": ("ALP",)}
ELEVATION_THRESHOLDS = {"enzyme": 3, "bili": 2, "alp": 2}


def screen_liver_injury(results: DataFrame, within_days: int) -> DataFrame:
    """Return each subject's peak post-baseline ULN ratios and first Hy's law signal.

    An enzyme elevation is a signal if bilirubin is elevated on that day or in the next
    ``within_days`` days and alkaline phosphatase is not. Results are first aggregated to one row
    per subject and day, so the number of calendar days bounds the window partition size.
    """
    uln_ratio = try_divide("aval", "anrhi")
    test_code = col("paramcd")
    peaks = [
        F.max(when(test_code.isin(*codes), uln_ratio)).alias(group)
        for group, codes in LIVER_TESTS.items()
    ]
    daily_peaks = (
        results.dropna(subset=["aval"])
        .where(is_post_baseline() & (col("anrhi") > 0))
        .where(
            test_code.isin([code for codes in LIVER_TESTS.values() for code in codes])
        )
        .groupBy("usubjid", col("trta").alias("actarm"), "adt")
        .agg(*peaks)
    )

    def next_elevation_date(group: str) -> Column:
        elevation_date = when(col(group) >= ELEVATION_THRESHOLDS[group], col("adt"))
        next_date = F.min(elevation_date).over(
            Window.partitionBy("usubjid").orderBy(desc("adt"))
        )
        return when(datediff(next_date, "adt") <= within_days, next_date)

    is_enzyme_elevated = col("enzyme") >= ELEVATION_THRESHOLDS["enzyme"]
    is_signal = (
        is_enzyme_elevated
        & next_elevation_date("bili").isNotNull()
        & next_elevation_date("alp").isNull()
    )
    signal = when(
        is_signal, struct("adt", next_elevation_date("bili").alias("bili_date"))
    )
    return (
        daily_peaks.withColumn("signal", signal)
        .where(coalesce("enzyme", "bili").isNotNull())
        .groupBy("usubjid", "actarm")
        .agg(
            F.max("enzyme").alias("peak_enzyme"),
            F.max("bili").alias("peak_bili"),
            F.min("signal.adt").alias("signal_date"),
            F.min("signal.bili_date").alias("bili_date"),
        )
    )
