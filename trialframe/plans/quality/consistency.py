"""Duplicate key detection and record-level and cross-domain consistency checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode

from trialframe.functions.codes import all_matches, any_of
from trialframe.functions.dates import parse_date
from trialframe.functions.text import is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.reshape import union_with_source
from trialframe.operators.skew import salted_join
from trialframe.plans.terminology import DEATH, FATAL, SCREEN_FAILURE_ARM
from trialframe.sources.tables import INGESTION_COLUMNS, domain_table


def summarise_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and distinct variants per duplicate key; one variant means exact duplicates."""
    data_columns = [name for name in df.columns if name not in INGESTION_COLUMNS]
    return (
        df.groupBy(*data_columns)
        .agg(
            count("*").alias("n_rows"), F.min(INPUT_ORDER_COLUMN).alias("first_rec_no")
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_variants"),
            F.min("first_rec_no").alias("first_rec_no"),
        )
        .where(col("n_rows") > 1)
    )


def find_rule_violations(
    dm: DataFrame, ex: DataFrame, ds: DataFrame, ae: DataFrame
) -> DataFrame:
    """Return one row per rule violation in the exposure, disposition and adverse event records.

    All rules are evaluated after a single join to a table with one row of facts per subject.
    """
    ex_table, ds_table, ae_table = map(domain_table, ("ex", "ds", "ae"))
    id_columns = [INPUT_ORDER_COLUMN, "usubjid"]
    records_df = union_with_source(
        {
            ex_table: ex.select(*id_columns, "exstdtc", "exendtc").toDF(
                *id_columns, "start", "end"
            ),
            ds_table: ds.select(*id_columns, "dsstdtc").toDF(*id_columns, "start"),
            ae_table: ae.select(*id_columns, "aestdtc", "aeendtc", "aeout").toDF(
                *id_columns, "start", "end", "outcome"
            ),
        },
        "table_name",
    ).select(
        "table_name",
        *id_columns,
        is_non_empty("start").alias("has_start_text"),
        parse_date("start").alias("start_date"),
        parse_date("end").alias("end_date"),
        (col("outcome") == FATAL).alias("fatal"),
    )
    table_name = col("table_name")
    start_date = col("start_date")
    rules = {
        "unknown_subject": col("screen_failure").isNull(),
        "no_start_date": col("has_start_text") & start_date.isNull(),
        "ends_before_start": col("end_date") < start_date,
        "after_death": (table_name != ds_table) & (start_date > col("death_date")),
        "dosed_screen_failure": (table_name == ex_table) & col("screen_failure"),
        "fatal_without_death": col("fatal") & col("n_deaths").isNull(),
    }
    return (
        salted_join(records_df, _build_subject_facts(dm, ds), ["usubjid"])
        .where(any_of(rules.values()))
        .select(
            "table_name", *id_columns, explode(all_matches(rules)).alias("rule_name")
        )
    )


def _build_subject_facts(dm: DataFrame, ds: DataFrame) -> DataFrame:
    subjects_df = (
        dm.where(is_non_empty("usubjid"))
        .groupBy("usubjid")
        .agg(bool_or(col("arm").eqNullSafe(SCREEN_FAILURE_ARM)).alias("screen_failure"))
    )
    deaths_df = (
        ds.where(is_non_empty("usubjid") & (col("dsdecod") == DEATH))
        .groupBy("usubjid")
        .agg(
            count("*").alias("n_deaths"),
            F.min(parse_date("dsstdtc")).alias("death_date"),
        )
    )
    return subjects_df.join(deaths_df, "usubjid", "full")
