"""Derive the minimal, core and full variants of ADSL, the subject-level analysis dataset."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from trialframe.functions.codes import bin_numeric, first_match, recode, yes_no
from trialframe.functions.text import is_non_blank
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.columns import fill_missing
from trialframe.operators.skew import salted_join
from trialframe.plans.subjects import facts
from trialframe.plans.subjects.spec import DEFAULT_SPEC, SOURCE_COLUMNS, AdslSpec
from trialframe.plans.terminology import COMPLETED, DISCONTINUED, ONGOING
from trialframe.sources.tables import domain_table, read_table

MINIMAL_DEMOGRAPHICS = ("studyid", "usubjid", "subjid", "ageu", "age", "sex", "race")
MINIMAL_COLUMNS = (*MINIMAL_DEMOGRAPHICS, "trtsdt", "trtedt")
CORE_COLUMNS = (
    "studyid",
    "usubjid",
    "subjid",
    "ageu",
    "age",
    "agegrp1",
    "sex",
    "race",
    "trtsdt",
    "trtedt",
    "trt01p",
    "trt01a",
    "fasfl",
)


class AdslSources(NamedTuple):
    """The four source tables of the full ADSL."""

    dm: DataFrame
    suppdm: DataFrame
    ex: DataFrame
    ds: DataFrame

    def where(self, condition: Column) -> AdslSources:
        """Apply the same filter, such as a data cut, to all four tables."""
        return AdslSources(*(df.where(condition) for df in self))


def read_sources(spark: SparkSession, data_dir: str) -> AdslSources:
    """Read the four pooled tables, raising an error if a table or required column is missing."""
    tables = {
        domain: read_table(
            spark, data_dir, domain_table(domain), [INPUT_ORDER_COLUMN, *columns]
        )
        for domain, columns in SOURCE_COLUMNS.items()
    }
    return AdslSources(**tables)


def derive_age_group(spec: AdslSpec = DEFAULT_SPEC) -> Column:
    """Bin age into age groups. Units are not converted, and negative ages get no group."""
    return bin_numeric("age", spec.age_edges, spec.age_labels, spec.age_closed)


def derive_baseline_columns(spec: AdslSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Derive the age group, planned and actual arms with codes, and the full analysis set flag."""
    return {
        "agegrp1": derive_age_group(spec),
        "trt01p": col("arm"),
        "trt01pn": recode("arm", spec.arm_codes).cast("int"),
        "trt01a": col("actarm"),
        "trt01an": recode("actarm", spec.arm_codes).cast("int"),
        "fasfl": yes_no(col("trtsdt").isNotNull()),
    }


def derive_end_of_treatment_columns(spec: AdslSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Derive treatment status and reason from the completer flag and discontinuation reason."""
    reason = col("dcsreas")
    is_discontinued = (
        reason.isNotNull() if spec.blank_reason_discontinues else is_non_blank(reason)
    )
    is_completed = col(spec.completer_flag) == "Y"
    status = first_match(
        [(is_completed, COMPLETED), (is_discontinued, DISCONTINUED)], ONGOING
    )
    return {
        "eotstt": status,
        "dctreas": when(status == DISCONTINUED, reason).otherwise(""),
    }


def derive_variables(
    subjects_df: DataFrame, spec: AdslSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add all derived variables to rows already joined to the subject-level facts."""
    return (
        fill_missing(subjects_df, dict.fromkeys(spec.flags.values(), "N"))
        .withColumns(
            derive_baseline_columns(spec) | facts.derive_end_of_study_columns()
        )
        .withColumns(derive_end_of_treatment_columns(spec))
    )


def build_adsl(
    sources: AdslSources,
    spec: AdslSpec = DEFAULT_SPEC,
    within: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Build the full ADSL for subjects with a non-null, unique ID.

    The ``within`` columns are added to the subject key and come first in the output.
    The demographics columns in ``also`` are appended at the end.
    """
    keys = [*within, "usubjid"]
    subjects_df = (
        facts.get_unique_subjects(
            sources.dm.select(*within, *SOURCE_COLUMNS["dm"], *also), keys
        )
        .join(facts.derive_treatment_dates(sources.ex, keys), keys, "left")
        .join(facts.get_final_events(sources.ds, keys), keys, "left")
        .join(
            facts.pivot_flag_qualifiers(sources.suppdm, spec.flags, keys), keys, "left"
        )
    )
    return derive_variables(subjects_df, spec).select(*within, *spec.columns, *also)


def build_core_adsl(
    dm: DataFrame, ex: DataFrame, spec: AdslSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the 13 core ADSL columns, which need only demographics and exposure."""
    return (
        facts.get_unique_subjects(dm)
        .join(facts.derive_treatment_dates(ex), "usubjid", "left")
        .withColumns(derive_baseline_columns(spec))
        .select(*CORE_COLUMNS)
    )


def build_minimal_adsl(
    dm: DataFrame, ex: DataFrame, also: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Join treatment dates to every demographics row, without validating the subject key."""
    keys = [*within, "usubjid"]
    joined_df = salted_join(dm, facts.derive_treatment_dates(ex, keys), keys)
    return joined_df.select(*within, *MINIMAL_COLUMNS, *also)


def find_spec_changes(adsl: DataFrame, spec: AdslSpec) -> DataFrame:
    """List the subjects whose age group or treatment status would change under ``spec``."""
    new_columns = {"agegrp1": derive_age_group(spec)} | derive_end_of_treatment_columns(
        spec
    )
    before = struct(*new_columns)
    after = struct(*[value.alias(name) for name, value in new_columns.items()])
    diff_columns = [
        c for name, new in new_columns.items() for c in (name, new.alias(f"{name}_new"))
    ]
    return adsl.where(before != after).select("usubjid", "age", "trtedt", *diff_columns)
