"""Exact summary statistics.

Spark's exact ``percentile`` collects all of a group's values in one buffer. This module instead
counts each distinct value and derives the quartiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, NumericType, StructField

from trialframe.functions.basics import column
from trialframe.functions.numbers import nan_to_null
from trialframe.operators.ordering import group_aggregate, running_sum, apply_window
from trialframe.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute summary statistics for a numeric column per group, ignoring null and NaN.

    Returns ``n``, ``mean``, the sample ``std``, ``min_value``, the linearly interpolated
    ``q1``, ``median`` and ``q3``, and ``max_value``. Undefined statistics are null.
    """
    value, weight = col("_value"), col("_weight")
    counts_df = df.groupBy(
        *group_cols, nan_to_null(value_col).cast("double").alias("_value")
    ).agg(count(nan_to_null(value_col)).alias("_weight"))
    window_exprs = {
        "_through": running_sum(weight),
        "_n": group_aggregate(F.sum, weight),
        "_sum": group_aggregate(F.sum, value * weight),
    }
    cumulative_df = apply_window(
        checkpoint(counts_df), group_cols, [value], window_exprs
    )

    n = F.sum(weight)
    is_constant = F.min(value) == F.max(value)
    mean = try_divide("_sum", "_n")
    sum_of_squares = when(is_constant, 0.0).otherwise(
        F.sum(weight * (value - mean) ** 2)
    )
    return cumulative_df.groupBy(*group_cols).agg(
        coalesce(n, lit(0)).alias("n"),
        when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean"),
        sqrt(try_divide(sum_of_squares, n - 1)).alias("std"),
        F.min(value).alias("min_value"),
        *[
            _quantile(probability).alias(label)
            for label, probability in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Summarise all numeric and date columns in one pass, with one row per ``column_name``.

    Dates are converted to days since 1970-01-01.
    """
    double_cols = [
        (
            unix_date(column(f.name))
            if isinstance(f.dataType, DateType)
            else column(f.name)
        )
        .cast("double")
        .alias(f.name)
        for f in get_numeric_and_date_fields(df)
    ]
    # An all-null row affects no statistic but ensures one output row per column for empty input.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    wide_df = df.select(*double_cols).unionByName(null_row_df, allowMissingColumns=True)
    return describe(
        wide_df.unpivot([], None, "column_name", "value"), "value", ["column_name"]
    )


def get_numeric_and_date_fields(df: DataFrame) -> list[StructField]:
    """Return the numeric and date fields of the schema."""
    return [f for f in df.schema if isinstance(f.dataType, NumericType | DateType)]


def _quantile(probability: float) -> Column:
    index = probability * (col("_n") - 1)
    rows_before = col("_through") - col("_weight")
    low = F.max(when(rows_before <= floor(index), col("_value")))
    high = F.max(when(rows_before <= ceil(index), col("_value")))
    fraction = F.max(index - floor(index))
    return when(low == high, low).otherwise(low + (high - low) * fraction)
