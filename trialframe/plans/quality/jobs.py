"""Entry points for the data quality jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.columns import rename_columns
from trialframe.operators.counts import (
    count_categories,
    compute_histogram,
    add_appearance_order,
)
from trialframe.operators.keys import assert_unique
from trialframe.operators.profiling import (
    build_check_report,
    describe_schema,
    profile_columns,
)
from trialframe.operators.reshape import union_tables, union_with_source
from trialframe.operators.statistics import describe
from trialframe.plans.quality.consistency import (
    summarise_duplicates,
    find_rule_violations,
)
from trialframe.plans.subjects.adsl import build_minimal_adsl
from trialframe.sources.csv import export_csv
from trialframe.sources.tables import (
    INGESTION_COLUMNS,
    domain_table,
    read_domain,
    read_domains,
    read_table,
)
from trialframe.workspace import checkpoint, generate_temp_path

POOLED_TABLES = tuple(
    map(domain_table, ("dm", "ex", "ds", "ae", "suppdm", "suppds", "suppae"))
)
NATURAL_KEYS = {
    "dm": ("usubjid",),
    "ex": ("usubjid", "exseq"),
    "ds": ("usubjid", "dsseq"),
    "ae": ("usubjid", "aeseq"),
}
CATEGORY_COLUMNS = {
    "dm": ("sex", "race", "arm", "actarm"),
    "ds": ("dsdecod",),
    "suppdm": ("qnam",),
}
MEASUREMENT_DOMAINS = {"age": "dm", "exdose": "ex"}


def adsl_data_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preview_rows: int = 5,
) -> DataFrame:
    """Profile the minimal ADSL: size, null counts, age and date statistics, sex and race counts.

    Also exports its schema (``column_types``) and a preview in input order (``first_rows``) as CSV.
    """
    dm, ex = read_domains(spark, data_dir, "dm", "ex")
    adsl_with_order_df = checkpoint(
        build_minimal_adsl(dm, ex, also=[INPUT_ORDER_COLUMN])
    )
    adsl_df = adsl_with_order_df.drop(INPUT_ORDER_COLUMN)
    previews = {
        "column_types": describe_schema(adsl_df),
        "first_rows": adsl_with_order_df.orderBy(INPUT_ORDER_COLUMN)
        .limit(preview_rows)
        .drop(INPUT_ORDER_COLUMN),
    }
    export_csv(previews, output_dir or generate_temp_path(spark, "adsl-checks"))
    return build_check_report(adsl_df, categories=["sex", "race"])


def data_check_report(
    spark: SparkSession,
    data_dir: str,
    table: str = "sdtm_ex",
    categories: Sequence[str] = ("extrt", "exdosu"),
) -> DataFrame:
    """Run basic data quality checks on any table: size, nulls, statistics and category counts."""
    df = read_table(spark, data_dir, table, categories).drop(*INGESTION_COLUMNS)
    return build_check_report(df, categories)


def frequency_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "sdtm_ae",
    by: Sequence[str] = ("aebodsys", "aesev"),
) -> DataFrame:
    """Count the records and distinct subjects in any table, grouped by the ``by`` columns."""
    df = read_table(spark, data_dir, table, ["usubjid", *by]).dropna(subset=list(by))
    return df.groupBy(*by).agg(
        count("*").alias("n_records"), count_distinct("usubjid").alias("n_subjects")
    )


def column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = POOLED_TABLES
) -> DataFrame:
    """Profile every column of the given tables: type, nulls, blanks, distinct values and width.

    All counts are exact. ``all_missing`` flags the columns in which every value is missing.
    """
    return profile_columns({name: read_table(spark, data_dir, name) for name in tables})


def describe_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of age and dose for each study.

    Units are not converted and outliers are kept, so that studies with either issue stand out.
    """
    measurements = {
        name: read_domain(spark, data_dir, domain).select(
            "studyid", col(name).alias("value")
        )
        for name, domain in MEASUREMENT_DOMAINS.items()
    }
    values_df = union_with_source(measurements, "variable_name").dropna(
        subset=["studyid"]
    )
    return describe(values_df, "value", ["studyid", "variable_name"])


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a histogram of age with equal-width bins between the minimum and maximum.

    Returns one row per bin, including empty bins, ready to plot.
    """
    return compute_histogram(read_domain(spark, data_dir, "dm"), "age", bins)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of the categorical columns in order of first appearance, with their counts.

    Null, '' and case or whitespace variants are counted separately to show what needs recoding.
    """
    counts_df = union_tables(
        count_categories(read_domain(spark, data_dir, domain), columns)
        for domain, columns in CATEGORY_COLUMNS.items()
    )
    return add_appearance_order(counts_df)


def unique_key_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List duplicate natural keys in all domains, distinguishing exact duplicates from conflicts.

    If ``strict`` is set, any duplicate key fails the job.
    """
    duplicates = {}
    for domain, keys in NATURAL_KEYS.items():
        table_name = domain_table(domain)
        df = read_domain(spark, data_dir, domain)
        if strict:
            assert_unique(df, keys, table_name)
        duplicates[table_name] = rename_columns(
            summarise_duplicates(df, keys), {f"{domain}seq": "seq"}
        )
    return union_with_source(duplicates, "table_name").select(
        "table_name", "usubjid", "seq", "n_rows", "n_variants", "first_rec_no"
    )


def cross_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List record-level and cross-domain inconsistencies for data managers to query.

    Returns one row per record and violated rule: 'unknown_subject', 'no_start_date',
    'ends_before_start', 'after_death', 'dosed_screen_failure' or 'fatal_without_death'.
    """
    return find_rule_violations(*read_domains(spark, data_dir, "dm", "ex", "ds", "ae"))
