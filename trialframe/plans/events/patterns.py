"""Event distributions by subject, subgroup and site, and term co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, sqrt, try_divide

from trialframe.functions.numbers import percent
from trialframe.functions.text import is_non_empty
from trialframe.operators.cooccurrence import frequent_pairs
from trialframe.operators.counts import get_top_values, total_within, value_counts
from trialframe.plans.subjects.adsl import derive_age_group
from trialframe.plans.subjects.facts import get_treated_subjects, get_unique_subjects
from trialframe.workspace import checkpoint

# Sites below this z-score are flagged; about 1 in 200 sites would fall below it by chance.
UNDER_REPORTING_Z_THRESHOLD = -2.58


def tabulate_events_per_subject(ae: DataFrame, dm: DataFrame) -> DataFrame:
    """Count subjects by actual arm and number of event records, including zero."""
    event_counts = value_counts(ae, "usubjid")
    # Window partitions stay small: an arm's distinct n_events values sum to at most its event count.
    n_at_least = F.sum("n_subjects").over(
        Window.partitionBy("actarm").orderBy(desc("n_events"))
    )
    return (
        get_unique_subjects(dm)
        .dropna(subset=["actarm"])
        .join(event_counts, "usubjid", "left")
        .groupBy("actarm", coalesce("n", lit(0)).alias("n_events"))
        .agg(count("*").alias("n_subjects"))
        .withColumn(
            "pct_at_least",
            percent(n_at_least, total_within("actarm", count="n_subjects")),
        )
    )


def rank_terms_by_subgroup(ae: DataFrame, dm: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` terms by subject count within each sex, race and age group."""
    subgroup_cols = ["variable_name", "category"]
    subjects = get_unique_subjects(dm).select(
        "usubjid", "sex", "race", derive_age_group().alias("agegrp1")
    )
    subject_terms = _distinct_subject_terms(ae).join(subjects, "usubjid")
    top_terms = get_top_values(
        subject_terms.unpivot(["usubjid", "aedecod"], None, *subgroup_cols),
        "aedecod",
        k,
        subgroup_cols,
    )
    subgroup_sizes = value_counts(
        subjects.unpivot("usubjid", None, *subgroup_cols), *subgroup_cols
    )
    return top_terms.join(
        subgroup_sizes.withColumnRenamed("n", "n_subgroup"), subgroup_cols
    ).select(
        *subgroup_cols,
        col("rank").alias("term_rank"),
        "aedecod",
        col("n").alias("n_subjects"),
        "n_subgroup",
        percent("n", "n_subgroup").alias("pct"),
    )


def compare_site_reporting(
    ae: DataFrame,
    dm: DataFrame,
    ex: DataFrame,
    z_threshold: float = UNDER_REPORTING_Z_THRESHOLD,
) -> DataFrame:
    """Compare each site's proportion of treated subjects with an event to the rest of its study."""
    site_counts = (
        get_treated_subjects(dm, ex)
        .dropna(subset=["studyid", "siteid"])
        .join(value_counts(ae, "usubjid"), "usubjid", "left")
        .groupBy("studyid", "siteid")
        .agg(count("*").alias("n_subjects"), count("n").alias("n_reporting"))
    )
    n_subjects = col("n_subjects")
    n_reporting = col("n_reporting")
    other_sites_rate = try_divide(
        total_within("studyid", count=n_reporting) - n_reporting,
        total_within("studyid", count=n_subjects) - n_subjects,
    )
    p = col("other_share")
    # Equal fractions evaluate to the same double, so equal rates give a z-score of exactly 0.
    z_score = try_divide(n_reporting / n_subjects - p, sqrt(p * (1 - p) / n_subjects))
    return (
        site_counts.withColumn("other_share", other_sites_rate)
        .withColumn("z_score", z_score)
        .withColumn("flagged", (col("z_score") < z_threshold).eqNullSafe(True))
    )


def find_term_pairs(ae: DataFrame, min_subjects: int) -> DataFrame:
    """Return the term pairs that co-occur in at least ``min_subjects`` subjects, with their lift."""
    subject_terms = checkpoint(
        _distinct_subject_terms(ae.where(is_non_empty("usubjid")))
    )
    n_subjects = subject_terms.select("usubjid").distinct().count()
    lift = col("n_both") * float(n_subjects) / (col("n_a").cast("double") * col("n_b"))
    return (
        frequent_pairs(subject_terms, "usubjid", "aedecod", min_subjects)
        .withColumnsRenamed({"item_a": "term_a", "item_b": "term_b"})
        .withColumn("lift", lift)
    )


def _distinct_subject_terms(ae: DataFrame) -> DataFrame:
    return ae.where(is_non_empty("aedecod")).select("usubjid", "aedecod").distinct()
