"""String helpers for SDTM data, in which the empty string and null are distinct values."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate, trim, when

from trialframe.functions.basics import ColumnOrName, column


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the string is empty or only ASCII whitespace, and false for null."""
    return btrim(column(text), lit(string.whitespace)).eqNullSafe("")


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true if the string is neither null nor empty."""
    return column(text).isNotNull() & (column(text) != "")


def is_non_blank(text: ColumnOrName) -> Column:
    """Return true if the string contains a non-whitespace character."""
    return column(text).isNotNull() & ~is_blank(text)


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Replace null and empty strings with ``default``."""
    return when(is_non_empty(text), column(text)).otherwise(default)


def normalise_wording(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(column(text)), string.ascii_lowercase, string.ascii_uppercase)
