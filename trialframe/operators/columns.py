"""Column operations that need no shuffle: selecting, renaming, filling nulls and decoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import BinaryType

from trialframe.errors import MissingInputError
from trialframe.functions.basics import column
from trialframe.functions.binary import is_utf8
from trialframe.functions.codes import all_matches, any_of


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise :class:`MissingInputError` listing any required columns missing from ``df``."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise MissingInputError(
            f"{table_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def rename_columns(
    df: DataFrame, renames: Mapping[str, str], fill_value: Any = None
) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Missing columns are ignored.

    If ``fill_value`` is set, it then replaces nulls in every target column that exists, including
    columns that already had the target name.
    """
    new_names = [renames.get(name, name) for name in df.columns]
    if len(set(new_names)) < len(new_names):
        raise ValueError(f"renaming would repeat a column name: {new_names}")
    renamed_df = df.toDF(*new_names)
    if fill_value is None:
        return renamed_df
    return fill_missing(
        renamed_df, {name: fill_value for name in renames.values() if name in new_names}
    )


def fill_missing(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls (not '') with per-column defaults. Unlike ``fillna``, never skips a column."""
    return df.withColumns(
        {name: coalesce(column(name), lit(value)) for name, value in defaults.items()}
    )


def decode_binary_columns(df: DataFrame) -> DataFrame:
    """Decode every binary column as strict UTF-8, dropping rows with any invalid value."""
    decoded_columns = {
        name: column(name).cast("string") for name in _binary_columns(df)
    }
    return df.where(~_has_invalid_utf8(df)).withColumns(decoded_columns)


def undecodable_rows(df: DataFrame) -> DataFrame:
    """Return the rows with invalid UTF-8, keeping the raw bytes and adding ``failing_columns``."""
    failing_columns = all_matches(
        {name: ~is_utf8(name) for name in _binary_columns(df)}
    )
    return df.where(_has_invalid_utf8(df)).withColumn(
        "failing_columns", failing_columns.cast("array<string>")
    )


def _binary_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, BinaryType)]


def _has_invalid_utf8(df: DataFrame) -> Column:
    return any_of(~is_utf8(name) for name in _binary_columns(df))
