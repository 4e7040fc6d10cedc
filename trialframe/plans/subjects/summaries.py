"""Standard summary tables of a study's subjects.

Subjects are aggregated first, so the windows for totals and percentages cover only a few category
rows per study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
    row_number,
    when,
)

from trialframe.functions.codes import recode
from trialframe.functions.numbers import percent
from trialframe.functions.text import default_if_empty
from trialframe.operators.columns import fill_missing
from trialframe.operators.counts import count_by_level, total_within, value_counts
from trialframe.operators.reshape import union_tables
from trialframe.operators.statistics import describe
from trialframe.plans.subjects import facts
from trialframe.plans.subjects.adsl import derive_age_group
from trialframe.plans.subjects.spec import DEFAULT_SPEC, AdslSpec
from trialframe.plans.terminology import DISCONTINUED
from trialframe.workspace import checkpoint

# Maps each demographics qualifier to the column that counts subjects with the value 'Y'.
POPULATION_COUNTS = {
    "SAFETY": "n_saf",
    "ITT": "n_itt",
    "EFFICACY": "n_eff",
    "COMPLT8": "n_comp8",
    "COMPLT16": "n_comp16",
    "COMPLT24": "n_comp24",
}

_ARM_KEYS = ("studyid", "arm")


def tabulate_demographics(dm: DataFrame) -> DataFrame:
    """Summarise age in years and the distribution of sex and race per study and planned arm."""
    subjects = checkpoint(
        facts.get_unique_subjects(dm)
        .dropna(subset=list(_ARM_KEYS))
        .select(
            *_ARM_KEYS,
            when(col("ageu") == "YEARS", col("age")).alias("age"),
            *[
                default_if_empty(name, "MISSING").alias(name)
                for name in ("sex", "race")
            ],
        )
    )
    age_stats = describe(subjects, "age", _ARM_KEYS).withColumns(
        {"variable_name": lit("age"), "category": lit("")}
    )
    categories = subjects.unpivot(
        list(_ARM_KEYS), ["sex", "race"], "variable_name", "category"
    )
    category_counts = value_counts(categories, *_ARM_KEYS, "variable_name", "category")
    # Each subject has exactly one sex category, so those counts sum to the arm size.
    arm_size = total_within(
        *_ARM_KEYS, count=when(col("variable_name") == "sex", col("n"))
    )
    return (
        union_tables([age_stats, category_counts])
        .withColumn("n_subjects", arm_size)
        .select(
            *_ARM_KEYS,
            "variable_name",
            "category",
            "n_subjects",
            "n",
            percent("n", "n_subjects").alias("pct"),
            "mean",
            "std",
            "median",
            "min_value",
            "max_value",
        )
    )


def tabulate_disposition(dm: DataFrame, ds: DataFrame) -> DataFrame:
    """Count subjects by study, planned arm, end-of-study status and discontinuation reason."""
    reason = when(
        col("eosstt") == DISCONTINUED, default_if_empty("dcsreas", "NOT GIVEN")
    )
    subjects = (
        facts.get_unique_subjects(dm)
        .join(facts.get_final_events(ds), "usubjid", "left")
        .withColumns(facts.derive_end_of_study_columns())
        .withColumn("reason", reason.otherwise(""))
    )
    return (
        value_counts(subjects, *_ARM_KEYS, "eosstt", "reason")
        .withColumn("n_subjects", total_within(*_ARM_KEYS))
        .withColumn("pct", percent("n", "n_subjects"))
    )


def tabulate_populations(dm: DataFrame, suppdm: DataFrame, ex: DataFrame) -> DataFrame:
    """Count each analysis population by study and planned arm, with rollup totals."""
    subjects = (
        facts.get_unique_subjects(dm)
        .join(facts.derive_treatment_dates(ex), "usubjid", "left")
        .join(facts.pivot_flag_qualifiers(suppdm, POPULATION_COUNTS), "usubjid", "left")
    )
    key_defaults = dict.fromkeys(_ARM_KEYS, "")
    counts = (
        fill_missing(subjects, key_defaults)
        .rollup(*_ARM_KEYS)
        .agg(
            recode(grouping_id(), {0: "arm", 1: "study"}, "all").alias("row_kind"),
            count("*").alias("n_subjects"),
            count("trtsdt").alias("n_fas"),
            *[
                count_if(col(name) == "Y").alias(name)
                for name in POPULATION_COUNTS.values()
            ],
        )
    )
    return fill_missing(counts, key_defaults).select(
        "row_kind", *_ARM_KEYS, "n_subjects", "n_fas", *POPULATION_COUNTS.values()
    )


def tabulate_arm_changes(dm: DataFrame) -> DataFrame:
    """Cross-tabulate planned and actual arm per study, with percentages of the planned arm."""
    return value_counts(
        facts.get_unique_subjects(dm), *_ARM_KEYS, "actarm"
    ).withColumns(
        {
            "pct": percent("n", total_within(*_ARM_KEYS)),
            "differs": col("arm") != col("actarm"),
        }
    )


def tabulate_age_groups(dm: DataFrame, spec: AdslSpec = DEFAULT_SPEC) -> DataFrame:
    """Count subjects per study and age group, including empty groups, and rank groups by size."""
    subjects = facts.get_unique_subjects(dm).dropna(subset=["studyid"])
    with_age_group = subjects.withColumn("agegrp1", derive_age_group(spec))
    rank_window = Window.partitionBy("studyid").orderBy(desc("n"), "band_no")
    return (
        count_by_level(with_age_group, "agegrp1", spec.age_labels, ["studyid"])
        .withColumnRenamed("level_no", "band_no")
        .withColumn("count_rank", row_number().over(rank_window))
    )
