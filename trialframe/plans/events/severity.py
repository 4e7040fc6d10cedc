"""Conversion between severity names and numeric grades, used to find the worst severity."""

from __future__ import annotations

from pyspark.sql import Column

from trialframe.functions.basics import ColumnOrName
from trialframe.functions.codes import recode
from trialframe.plans.terminology import SEVERITIES

_SEVERITY_BY_GRADE = dict(enumerate(SEVERITIES, 1))


def severity_grade(severity: ColumnOrName = "aesev") -> Column:
    """Map a severity name to a grade from 1 (mild) to 3 (severe), or null if unrecognised."""
    return recode(severity, {name: grade for grade, name in _SEVERITY_BY_GRADE.items()})


def severity_name(grade: ColumnOrName) -> Column:
    """Map a grade to its severity name; the inverse of :func:`severity_grade`."""
    return recode(grade, _SEVERITY_BY_GRADE)
