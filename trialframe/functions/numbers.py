"""Numeric helpers for SDTM data, which stores numbers as doubles and numeric keys as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, isnan, rint, try_divide, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from trialframe.functions.basics import ColumnOrName, column

# Doubles represent every integer up to this value exactly.
MAX_SAFE_INTEGER = 10**15

_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise count it and sort it above every number."""
    return when(~isnan(column(number)), column(number))


def field_value(field: StructField) -> Column:
    """Return the column for ``field``, replacing NaN with null for floating-point types."""
    is_floating_point = isinstance(field.dataType, DoubleType | FloatType)
    return nan_to_null(field.name) if is_floating_point else column(field.name)


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and for positive or negative infinity."""
    return F.abs(column(number)) < float("inf")


def is_safe_integer(number: ColumnOrName) -> Column:
    """Return true for an integer value small enough to be represented exactly as a double."""
    value = column(number)
    return (F.abs(value) <= MAX_SAFE_INTEGER) & (rint(value) == value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string. '1', ' 1' and '1.0' are equal; 'NaN', '1d', etc. become null."""
    return try_cast_key(text, DoubleType())


def format_number(number: ColumnOrName) -> Column:
    """Format safe integers as plain digits and all other numbers at full precision."""
    value = column(number)
    return when(
        is_safe_integer(value), value.try_cast("long").cast("string")
    ).otherwise(value.cast("string"))


def try_cast_key(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast a string key to ``data_type``, returning null if it is not valid for that type."""
    value = column(text)
    if not isinstance(data_type, NumericType):
        return value.try_cast(data_type)
    numeric_text = when(value.rlike(_DECIMAL_PATTERN), value)
    if not isinstance(data_type, IntegralType):
        return numeric_text.try_cast(data_type)
    decimal_value = numeric_text.try_cast("decimal(38,18)")
    return when(
        decimal_value == floor(decimal_value), decimal_value.try_cast(data_type)
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if that is 0."""
    return try_divide(100.0 * column(numerator), column(denominator))
