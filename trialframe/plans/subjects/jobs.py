"""Entry points of the subject-level jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialframe.errors import KeyViolationError
from trialframe.operators.joins import compare_tables
from trialframe.operators.keys import MAX_ERROR_EXAMPLES
from trialframe.plans.deliveries import (
    DEFAULT_CUTOFF_DATES,
    build_delivery_filters,
    loaded_before,
)
from trialframe.plans.subjects import adsl, facts, summaries
from trialframe.plans.subjects.linkage import link_persons
from trialframe.plans.subjects.refresh import AdslStore
from trialframe.plans.subjects.sampling import sample_per_site
from trialframe.plans.subjects.spec import DEFAULT_SPEC, SOURCE_COLUMNS, AdslSpec
from trialframe.sources.csv import write_csv
from trialframe.sources.tables import (
    domain_table,
    read_domain,
    read_domains,
    read_table,
    write_report,
    write_table,
)
from trialframe.workspace import generate_temp_path


def adsl_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: AdslSpec = DEFAULT_SPEC,
    strict: bool = False,
) -> DataFrame:
    """Derive the full subject-level table (ADSL), validate its key and export it.

    Writes ``adsl`` (Parquet), ``adsl_csv``, and ``withheld``: the demographics rows with a null
    or duplicate id. With ``strict``, any such row fails the run before anything is written.
    """
    output_dir = output_dir or generate_temp_path(spark, "adsl")
    sources = adsl.read_sources(spark, data_dir)
    _check_subject_key(sources.dm, output_dir, strict)
    adsl_df = write_table(adsl.build_adsl(sources, spec), f"{output_dir}/adsl")
    write_csv(adsl_df.toDF(*map(str.upper, adsl_df.columns)), f"{output_dir}/adsl_csv")
    return adsl_df


def adsl_core(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: AdslSpec = DEFAULT_SPEC,
    strict: bool = False,
) -> DataFrame:
    """Derive the 13-column subject table from demographics and dosing only.

    Rows with a null or duplicate id are written to ``withheld``, or fail the run with ``strict``.
    """
    dm, ex = (
        read_table(spark, data_dir, domain_table(name), SOURCE_COLUMNS[name])
        for name in ("dm", "ex")
    )
    _check_subject_key(dm, output_dir or generate_temp_path(spark, "adsl-core"), strict)
    return adsl.build_core_adsl(dm, ex, spec)


def adsl_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add first and last dose dates to every demographics row, without validating the key.

    Duplicate and null ids are kept, so the table is suitable for exploring raw data.
    """
    return adsl.build_minimal_adsl(*read_domains(spark, data_dir, "dm", "ex"))


def adsl_rule_corrections(
    spark: SparkSession, data_dir: str, spec: AdslSpec = DEFAULT_SPEC
) -> DataFrame:
    """List subjects whose age group or treatment status changes under the corrected ADSL rules.

    Returns one row per affected subject with the current and corrected values, to help decide
    whether to build with ``AdslSpec.corrected()``.
    """
    adsl_df = adsl.build_adsl(adsl.read_sources(spark, data_dir), spec)
    return adsl.find_spec_changes(adsl_df, spec.corrected())


def adsl_cut_compare(
    spark: SparkSession,
    data_dir: str,
    cut: str = "2021-01-01",
    spec: AdslSpec = DEFAULT_SPEC,
) -> DataFrame:
    """List every subject and value in ADSL that changed since an interim data cut.

    The interim table is derived from the rows loaded before ``cut``. A subject is 'added',
    'removed', or has one 'changed' row per variable, with both values as strings.
    """
    sources = adsl.read_sources(spark, data_dir)
    interim_df = adsl.build_adsl(sources.where(loaded_before(cut)), spec)
    return compare_tables(interim_df, adsl.build_adsl(sources, spec), facts.SUBJECT_KEY)


def adsl_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[str] = DEFAULT_CUTOFF_DATES,
    first_delivery: int = 1,
    spec: AdslSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Incrementally refresh a stored ADSL, updating only the subjects each delivery affects.

    ``cuts`` split the input by load time into deliveries, numbered from ``first_delivery``.
    A delivery already applied to ``output_dir`` with the same rows is skipped, and no row is
    counted twice, so a rerun resumes where it stopped, even with more input or different cuts.
    """
    store = AdslStore(
        spark, output_dir or generate_temp_path(spark, "adsl-refresh"), spec
    )
    sources = adsl.read_sources(spark, data_dir)
    for delivery_no, delivery_filter in build_delivery_filters(
        cuts, first_delivery
    ).items():
        store.apply(delivery_no, sources.where(delivery_filter))
    return store.read()


def demographics_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each study's baseline table by planned arm: age, sex and race.

    The table shows whether the arms are comparable. Each arm has one row of statistics for ages
    given in years, and one row per category of sex and race, including missing values.
    """
    return summaries.tabulate_demographics(read_domain(spark, data_dir, "dm"))


def disposition_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's subjects by planned arm, end-of-study status and discontinuation reason.

    Each subject is counted once, by their latest disposition event, or as ongoing if there is none.
    """
    return summaries.tabulate_disposition(*read_domains(spark, data_dir, "dm", "ds"))


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the analysis populations by study and planned arm, with study and overall totals.

    These are the denominators of the other tables. ``row_kind`` is 'arm', 'study' or 'all'.
    """
    return summaries.tabulate_populations(
        *read_domains(spark, data_dir, "dm", "suppdm", "ex")
    )


def planned_vs_actual_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate planned and actual arm to show deviations from the assigned treatment.

    Returns one row per study and combination, with its percentage of the planned arm.
    """
    return summaries.tabulate_arm_changes(read_domain(spark, data_dir, "dm"))


def age_group_counts(
    spark: SparkSession, data_dir: str, spec: AdslSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count each study's subjects per age group, including empty groups.

    The groups match those in ADSL, and ``count_rank`` ranks them by size within each study.
    """
    return summaries.tabulate_age_groups(read_domain(spark, data_dir, "dm"), spec)


def review_sample(
    spark: SparkSession, data_dir: str, seed: str = "review-1", one_in: int = 10
) -> DataFrame:
    """Draw a deterministic sample of subjects, stratified by site, for source-data review.

    Samples one in ``one_in`` subjects per site, with a minimum of one. The same ``seed`` always
    produces the same sample, so an auditor can reproduce it.
    """
    return sample_per_site(read_domain(spark, data_dir, "dm"), seed, one_in)


def person_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each person's enrolments across studies using references to previous subject ids.

    Pooled analyses would otherwise count that person several times. Returns one row per subject
    id, with the person's smallest id as ``person_id``.
    """
    return link_persons(*read_domains(spark, data_dir, "dm", "suppdm"))


def _check_subject_key(dm: DataFrame, output_dir: str, strict: bool) -> None:
    rejected_df = facts.find_rejected_subjects(dm)
    if strict and (
        examples := rejected_df.select("usubjid", "problem").take(MAX_ERROR_EXAMPLES)
    ):
        raise KeyViolationError(
            f"usubjid does not identify subjects, such as {examples}"
        )
    write_report(
        rejected_df, f"{output_dir}/withheld", "demographics rows fail the key check"
    )
