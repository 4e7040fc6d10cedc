"""Helpers for building columns from names and Python values."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, struct

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, escaping dots and backticks. A Column is returned unchanged."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")


def make_struct(**fields: Any) -> Column:
    """Build a struct from named columns or literals. Strings are literals, not column names."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a large or nested literal via JSON. ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
