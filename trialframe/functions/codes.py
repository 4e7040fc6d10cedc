"""Conditional expressions for derived variables: code list lookups, rules, flags and binning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when

from trialframe.functions.basics import ColumnOrName, column


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching rule, or ``default``. Null conditions do not match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. The result is never null."""
    return reduce(or_, conditions, lit(False)).eqNullSafe(True)


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return an array with the name of every rule whose condition is true."""
    return array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )


def recode(
    value: ColumnOrName, codes: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map a value using a code list. Null and unmapped values return ``default``."""
    return first_match(
        [(column(value) == key, code) for key, code in codes.items()], default
    )


def yes_no(condition: Column) -> Column:
    """Convert a condition to a 'Y' or 'N' flag. A null condition returns 'N'."""
    return when(condition, "Y").otherwise("N")


def bin_numeric(
    number: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[Any],
    closed: Literal["left", "right"] = "right",
) -> Column:
    """Return the label of the bin containing ``number``, with bins defined by ``edges``.

    ``closed`` sets which side of each bin is inclusive. The first and last edges are always
    inclusive. Null, NaN and out-of-range values return null.
    """
    if closed not in ("left", "right"):
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    if len(edges) != len(labels) + 1 or any(
        low > high for low, high in pairwise(edges)
    ):
        raise ValueError("edges must ascend and be one more than the labels")
    value = column(number)
    conditions = [
        value <= edge if closed == "right" else value < edge for edge in edges[1:-1]
    ]
    return when(
        value.between(edges[0], edges[-1]),
        first_match(zip(conditions, labels), labels[-1]),
    )
