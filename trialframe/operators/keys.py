"""Deduplication by key and key uniqueness checks.

All operators use aggregations, so hot keys are reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
)

from trialframe.errors import KeyViolationError
from trialframe.functions.basics import ColumnOrName, column
from trialframe.operators import INPUT_ORDER_COLUMN

MAX_ERROR_EXAMPLES = 5


def date_desc_sort_key(date: ColumnOrName) -> Column:
    """Return an ascending sort key that orders dates descending, with nulls last."""
    return coalesce(-unix_date(column(date)), lit(2**31 - 1))


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = (INPUT_ORDER_COLUMN,),
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order``.

    Null keys form their own group. ``aggregates`` are computed over all rows of each key and
    appended as columns.
    """
    return _pick(df, keys, min_by(_row(df, keys), struct(*order)), aggregates)


def keep_last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = (INPUT_ORDER_COLUMN,),
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate like :func:`keep_first_per_key`, but keep the last row."""
    return _pick(df, keys, max_by(_row(df, keys), struct(*order)), aggregates)


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is not null and occurs exactly once."""
    value_aggs = [
        first(column(name)).alias(name) for name in df.columns if name not in keys
    ]
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("_n_rows"), *value_aggs)
        .where(col("_n_rows") == 1)
        .select(*map(column, df.columns))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count ``n_rows``. Nulls are treated as equal."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).where(col("n_rows") > 1)


def assert_unique(
    df: DataFrame, keys: Sequence[str], table_name: str = "the table"
) -> None:
    """Raise :class:`KeyViolationError`, with a few examples, if there are duplicate keys."""
    duplicates = find_duplicate_keys(df, keys).take(MAX_ERROR_EXAMPLES)
    if duplicates:
        examples = [row.asDict() for row in duplicates]
        raise KeyViolationError(
            f"{', '.join(keys)} repeats in {table_name}, such as {examples}"
        )


def _row(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[column(name) for name in df.columns if name not in keys])


def _pick(
    df: DataFrame,
    keys: Sequence[str],
    selected_row: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    row_cols = [
        column(name) if name in keys else col("_winner")[name].alias(name)
        for name in df.columns
        if name not in aggregates
    ]
    return (
        df.groupBy(*keys)
        .agg(selected_row.alias("_winner"), *agg_exprs)
        .select(*row_cols, *aggregates)
    )
