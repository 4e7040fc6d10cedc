"""Frequency tables. Nulls are excluded unless noted otherwise; empty strings are counted."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, inline, lit, struct

from trialframe.functions.basics import ColumnOrName, column, make_struct
from trialframe.functions.codes import bin_numeric
from trialframe.functions.numbers import is_finite
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.ordering import row_number, apply_window, get_top_rows
from trialframe.operators.skew import find_hot_keys
from trialframe.workspace import checkpoint


def value_counts(df: DataFrame, *columns: str, weight: str | None = None) -> DataFrame:
    """Return the row count, or the sum of ``weight``, per combination of values as ``n``."""
    count_expr = F.count("*") if weight is None else F.sum(weight)
    return df.dropna(subset=list(columns)).groupBy(*columns).agg(count_expr.alias("n"))


def total_within(*partition_cols: str, count: ColumnOrName = "n") -> Column:
    """Return a frequency table's marginal total: the sum of ``count`` per ``partition_cols``."""
    return F.sum(count).over(Window.partitionBy(*partition_cols))


def add_frequency_ranks(counts_df: DataFrame, col_name: str) -> DataFrame:
    """Rank a frequency table by descending count (``count_rank``) and by value (``label_rank``)."""
    ranked_df = checkpoint(counts_df.withColumn("_variable", lit(col_name)))
    hot_keys = find_hot_keys(ranked_df, ["_variable"])
    for rank_col, order in {
        "count_rank": [desc("n"), col_name],
        "label_rank": [col_name],
    }.items():
        ranked_df = apply_window(
            ranked_df, ["_variable"], order, {rank_col: row_number()}, hot_keys
        )
        ranked_df = ranked_df.withColumn(rank_col, col(rank_col).cast("int"))
    return ranked_df.drop("_variable")


def get_top_values(
    df: DataFrame,
    col_name: str,
    k: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the ``k`` most frequent values with ``n`` and ``rank``; ties sort by value."""
    counts_df = value_counts(df, *by, col_name, weight=weight)
    return get_top_rows(counts_df, [desc("n"), col_name], k, "rank", by)


def count_by_level(
    df: DataFrame, col_name: str, levels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each level of an ordered category per group, with ``level_no`` and zero counts."""
    level_counts = [
        struct(
            lit(level).alias(col_name),
            lit(level_no).alias("level_no"),
            count_if(column(col_name) == level).alias("n"),
        )
        for level_no, level in enumerate(levels, 1)
    ]
    return (
        df.groupBy(*by)
        .agg(array(*level_counts).alias("_cells"))
        .select(*by, inline("_cells"))
    )


def count_categories(
    df: DataFrame, columns: Sequence[str], order_col: str = INPUT_ORDER_COLUMN
) -> DataFrame:
    """Count values (including null) of several columns in one pass, with their first occurrence."""
    string_df = df.select(
        order_col, *[column(name).cast("string").alias(name) for name in columns]
    )
    return (
        string_df.unpivot(order_col, None, "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n"), F.min(order_col).alias("first_rec_no"))
    )


def add_appearance_order(counts_df: DataFrame) -> DataFrame:
    """Add ``appearance_no`` to :func:`count_categories` output, by first occurrence per column."""
    numbered_df = apply_window(
        checkpoint(counts_df),
        ["column_name"],
        ["first_rec_no"],
        {"appearance_no": row_number()},
    )
    return numbered_df.select(
        "column_name", col("appearance_no").cast("int"), "category", "n", "first_rec_no"
    )


def compute_histogram(df: DataFrame, col_name: str, bins: int = 20) -> DataFrame:
    """Count the finite values in equal-width bins between the minimum and maximum.

    Bins are left-closed, and the last bin also includes the maximum. The range of a constant
    column is extended by 0.5 on each side. A column with no finite values returns no rows.
    """
    values_df = df.select(column(col_name).cast("double").alias("value")).where(
        is_finite("value")
    )
    low, high = values_df.agg(F.min("value"), F.max("value")).fillna(0.0).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + i * (high - low) / bins for i in range(bins + 1)]
    bin_numbers = range(1, bins + 1)
    binned_df = values_df.select(
        bin_numeric("value", [*edges[:-1], high], bin_numbers, "left").alias("bin")
    )
    bin_counts = [
        make_struct(
            bin_no=bin_no,
            bin_lower=lower,
            bin_upper=upper,
            n=count_if(col("bin") == bin_no),
        )
        for bin_no, (lower, upper) in zip(bin_numbers, pairwise(edges))
    ]
    counts_df = binned_df.agg(
        array(*bin_counts).alias("cells"), F.count("*").alias("n_values")
    )
    return counts_df.where(col("n_values") > 0).select(inline("cells"))
