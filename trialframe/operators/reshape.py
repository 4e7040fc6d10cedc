"""Create and union DataFrames, and pivot name/value rows into columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    create_map,
    inline,
    lit,
    map_from_entries,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from trialframe.operators import INPUT_ORDER_COLUMN

MAX_NARROW_PIVOT_COLUMNS = 12


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Like :func:`union_tables`, but prepend a column with the name of each row's source table."""
    return union_tables(
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    name_column: str,
    value_column: str,
    column_mapping: Mapping[str, str],
    order_col: str = INPUT_ORDER_COLUMN,
) -> DataFrame:
    """Pivot to one row per non-null key, taking the first non-null value for each name.

    ``column_mapping`` maps the values of ``name_column`` to output column names.
    """
    filtered_df = df.where(col(name_column).isin(*column_mapping))
    map_df = build_first_value_map(
        filtered_df, keys, name_column, value_column, list(column_mapping), order_col
    )
    return map_df.select(
        *keys,
        *[col("_firsts")[name].alias(alias) for name, alias in column_mapping.items()],
    )


def build_first_value_map(
    df: DataFrame,
    keys: Sequence[str],
    name_column: str,
    value_column: str,
    names: Sequence[str],
    order_col: str = INPUT_ORDER_COLUMN,
) -> DataFrame:
    """Return one row per non-null key, with a ``_firsts`` map of each name's first non-null value.

    Supports any number of ``names``. The map may also contain names that were not requested.
    """
    name_expr = col(name_column)
    valid_df = df.dropna(subset=[*keys, name_column, value_column])
    if 0 < len(names) <= MAX_NARROW_PIVOT_COLUMNS:
        first_values = [
            min_by(value_column, when(name_expr == name, col(order_col)))
            for name in names
        ]
        map_args = [
            expr for pair in zip(map(lit, names), first_values) for expr in pair
        ]
        return valid_df.groupBy(*keys).agg(create_map(*map_args).alias("_firsts"))
    # Per-name aggregates are all evaluated on every row, so for wide pivots a second shuffle is cheaper.
    return (
        valid_df.groupBy(*keys, name_expr)
        .agg(min_by(value_column, order_col).alias("_first"))
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct(name_expr, "_first"))).alias("_firsts")
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, needs no Python worker."""
    row_array = array(*[struct(*map(lit, row)) for row in rows])
    typed_array = row_array.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(typed_array))
