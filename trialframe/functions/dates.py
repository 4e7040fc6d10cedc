"""Parse ISO 8601 ``--DTC`` strings. Values are parsed independently and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, substring, when

from trialframe.functions.basics import ColumnOrName, column
from trialframe.functions.text import is_non_empty

# Spark's casts also accept '2020-3-5' and padded strings, so validate the format first.
_YEAR_PATTERN = "^(?!0000)[0-9]{4}"
_DATE_PREFIX_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = (
    _DATE_PREFIX_PATTERN + r"T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
)
_YEAR_MONTH_PATTERN = _YEAR_PATTERN + r"-(0[1-9]|1[0-2])\z"
_YEAR_ONLY_PATTERN = _YEAR_PATTERN + r"(---[0-9]{2})?\z"

# SDTM's ISO 8601 variant: trailing components may be omitted, and a hyphen marks an unknown one.
_HOUR = "([01][0-9]|2[0-3])"
_MINUTE = "[0-5][0-9]"
_ISO_8601_PATTERN = (
    r"^((?!0000)[0-9]{4}|-)(-(0[1-9]|1[0-2]|-)(-(0[1-9]|[12][0-9]|3[01]|-)"
    rf"(T({_HOUR}|-)(:({_MINUTE}|-)(:{_MINUTE}(\.[0-9]+)?)?)?(Z|[+-]{_HOUR}(:{_MINUTE})?)?)?)?)?"
    r"(?<!-)\z"
)


def parse_date(text: ColumnOrName) -> Column:
    """Parse the leading yyyy-MM-dd date. Partial or invalid dates return null."""
    value = column(text)
    return when(
        value.rlike(_DATE_PREFIX_PATTERN), substring(value, 1, 10).try_cast("date")
    )


def parse_datetime(text: ColumnOrName) -> Column:
    """Parse a local datetime with minute or second precision. Other values return null."""
    value = column(text)
    return when(value.rlike(_DATETIME_PATTERN), value.try_cast("timestamp_ntz"))


def complete_date(text: ColumnOrName) -> Column:
    """Like :func:`parse_date`, but impute partial dates to the first day of the month or year."""
    value = column(text)
    partial_date = when(value.rlike(_YEAR_MONTH_PATTERN), value).when(
        value.rlike(_YEAR_ONLY_PATTERN), substring(value, 1, 4)
    )
    return coalesce(parse_date(value), partial_date.try_cast("date"))


def is_iso_8601(text: ColumnOrName) -> Column:
    """Return whether the entire string is a valid full or partial ISO 8601 date or datetime."""
    value = column(text)
    return value.rlike(_ISO_8601_PATTERN) & (
        ~value.rlike(_DATE_PREFIX_PATTERN) | parse_date(value).isNotNull()
    )


def date_precision(text: ColumnOrName) -> Column:
    """Classify a date string as 'missing', 'time', 'day', 'month', 'year' or 'invalid'."""
    value = column(text)
    full_date_precision = when(value.rlike(_DATETIME_PATTERN), "time").otherwise("day")
    return (
        when(~is_non_empty(value), "missing")
        .when(parse_date(value).isNotNull(), full_date_precision)
        .when(value.rlike(_YEAR_MONTH_PATTERN), "month")
        .when(value.rlike(_YEAR_ONLY_PATTERN), "year")
        .otherwise("invalid")
    )


def inclusive_day_count(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return datediff(column(end_date), column(start_date)) + 1


def study_day(date: ColumnOrName, first_dose: ColumnOrName) -> Column:
    """Return the study day relative to the first dose, which is day 1. There is no day 0."""
    offset = datediff(column(date), column(first_dose))
    return when(offset >= 0, offset + 1).otherwise(offset)
