"""Data profiling for any table. The number of scans does not grow with the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    octet_length,
    stack,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from trialframe.functions.basics import column
from trialframe.functions.codes import any_of
from trialframe.functions.numbers import field_value
from trialframe.functions.text import is_blank
from trialframe.operators.counts import value_counts
from trialframe.operators.reshape import (
    create_literal_df,
    union_tables,
    union_with_source,
)
from trialframe.operators.statistics import (
    describe_columns,
    get_numeric_and_date_fields,
)

_DATA_KINDS = {
    "text": StringType,
    "integer": IntegralType,
    "number": FractionalType,
    "timestamp": TimestampType | TimestampNTZType,
}
_STATISTIC_LABELS = {"n": "count", "min_value": "min", "max_value": "max"}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of each table: data kind, null/blank/distinct counts and max byte length.

    Values are pre-aggregated before the shuffle, and all metrics are derived from those counts.
    """
    count = col("count")
    string_value = col("as_string")
    is_missing = col("missing")
    metrics_df = (
        union_with_source(
            {name: _count_cell_values(df) for name, df in tables.items()}, "table_name"
        )
        .groupBy("table_name", "column_no")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(is_missing, count)).alias("n_null"),
            F.sum(when(is_blank(string_value), count)).alias("n_blank"),
            count_if(~is_missing).alias("n_distinct"),
            F.max(octet_length(string_value)).alias("max_bytes"),
        )
    )
    schema_df = union_with_source(
        {name: describe_schema(df) for name, df in tables.items()}, "table_name"
    )
    count_cols = ["n_rows", "n_null", "n_blank", "n_distinct"]
    return (
        schema_df.join(metrics_df, ["table_name", "column_no"], "left")
        .fillna(0, count_cols)
        .select(
            "table_name",
            "column_name",
            "column_no",
            "data_kind",
            *count_cols,
            "max_bytes",
        )
        .withColumn("all_missing", col("n_null") + col("n_blank") == col("n_rows"))
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the schema as rows of ``column_name``, ``column_no``, ``data_type``, ``data_kind``."""
    rows = [
        (
            field.name,
            column_no,
            field.dataType.simpleString(),
            _get_data_kind(field.dataType),
        )
        for column_no, field in enumerate(df.schema, 1)
    ]
    schema = "column_name string, column_no int, data_type string, data_kind string"
    return create_literal_df(df.sparkSession, rows, schema)


def build_check_report(df: DataFrame, categories: Sequence[str] = ()) -> DataFrame:
    """Build a data quality report of ``column_name``, ``statistic``, ``category``, ``stat_value``.

    Includes row and null counts for every column, summary statistics for numeric and date
    columns, and value frequencies for the ``categories`` columns.
    """
    sections = [_count_nulls(df)]
    if get_numeric_and_date_fields(df):
        sections.append(_compute_summary_stats(df))
    if categories:
        string_df = df.select(
            *[column(name).cast("string").alias(name) for name in categories]
        )
        unpivoted_df = string_df.unpivot([], None, "column_name", "category")
        sections.append(
            value_counts(unpivoted_df, "column_name", "category")
            .withColumnRenamed("n", "stat_value")
            .withColumn("statistic", lit("frequency"))
        )
    return (
        union_tables(sections)
        .fillna("", ["category"])
        .select(
            "column_name", "statistic", "category", col("stat_value").cast("double")
        )
    )


def _get_data_kind(data_type: DataType) -> str:
    matches = (
        kind for kind, types in _DATA_KINDS.items() if isinstance(data_type, types)
    )
    return next(matches, data_type.typeName())


def _count_cell_values(df: DataFrame) -> DataFrame:
    """Count the values in each column, unpivoting to one column per data type to avoid casts."""
    data_types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    cols_by_type = dict(
        zip(data_types, ["as_string", *(f"slot{i}" for i in range(1, len(data_types)))])
    )
    typed_nulls = {data_type: lit(None).cast(data_type) for data_type in cols_by_type}
    stack_args = [
        expr
        for column_no, field in enumerate(df.schema, 1)
        for expr in (
            lit(column_no),
            *(typed_nulls | {field.dataType: field_value(field)}).values(),
        )
    ]
    is_missing = ~any_of(map(isnotnull, cols_by_type.values()))
    return (
        df.select(
            stack(lit(len(df.schema)), *stack_args).alias(
                "column_no", *cols_by_type.values()
            )
        )
        .groupBy("column_no", *cols_by_type.values())
        .count()
        .select("column_no", "as_string", is_missing.alias("missing"), "count")
    )


def _count_nulls(df: DataFrame) -> DataFrame:
    null_counts = [
        count_if(field_value(field).isNull()).alias(field.name) for field in df.schema
    ]
    return (
        df.agg(F.count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", None, "column_name", "nulls")
        .withColumnRenamed("_rows", "rows")
        .unpivot("column_name", None, "statistic", "stat_value")
        .withColumn("category", lit(""))
    )


def _compute_summary_stats(df: DataFrame) -> DataFrame:
    date_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]
    return (
        describe_columns(df)
        .withColumnsRenamed(_STATISTIC_LABELS)
        .unpivot("column_name", None, "statistic", "stat_value")
        .where(~((col("statistic") == "std") & col("column_name").isin(date_cols)))
    )
