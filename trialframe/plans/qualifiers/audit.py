"""Checks for issues a qualifier merge silently ignores: invalid keys, orphans and conflicts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    when,
)
from pyspark.sql.types import DataType, NumericType

from trialframe.functions.basics import make_struct
from trialframe.functions.codes import first_match, recode
from trialframe.functions.numbers import try_cast_key, format_number
from trialframe.functions.text import is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.columns import fill_missing
from trialframe.operators.qualifiers import SUBJECT_LEVEL_IDVAR, normalised_idvar
from trialframe.operators.reshape import union_with_source
from trialframe.operators.skew import find_hot_keys, salted_join


class QualifiedDomain(NamedTuple):
    """A parent domain, its qualifier table, and the parent columns allowed as join keys."""

    code: str
    parent: DataFrame
    supp: DataFrame
    record_keys: Sequence[str] = ()


def catalogue(supp_tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the qualifiers in each table with their key column, counts and merge mode."""
    group_keys = ["table_name", "rdomain", "idvar", "qnam"]
    supp_df = fill_missing(
        union_with_source(supp_tables, "table_name"), {"rdomain": "", "qnam": ""}
    )
    grouped = supp_df.withColumn("idvar", normalised_idvar()).groupBy(*group_keys)
    # min_by on a string forces a sort-based aggregation, so compute the distinct counts separately.
    labels_df = grouped.agg(min_by("qlabel", INPUT_ORDER_COLUMN).alias("qlabel"))
    counts_df = grouped.agg(
        count("*").alias("n_rows"),
        count_distinct("usubjid").alias("n_subjects"),
        count_distinct("qval").alias("n_values"),
        count_if(col("qval").isNull()).alias("n_null"),
        F.min(INPUT_ORDER_COLUMN).alias("first_rec_no"),
    )
    is_subject_level = bool_and(col("idvar") == SUBJECT_LEVEL_IDVAR).over(
        Window.partitionBy("table_name", "rdomain")
    )
    merge_mode = when(is_subject_level, "subject").otherwise("record")
    return labels_df.join(counts_df, group_keys).withColumn("merge_mode", merge_mode)


def find_conflicts(supp: DataFrame, domain: str) -> DataFrame:
    """Find subject-level qualifiers with conflicting values. A merge keeps only the first value."""
    value_counts_df = (
        supp.where((col("rdomain") == domain) & is_non_empty("usubjid"))
        .dropna(subset=["qnam", "qval"])
        .groupBy("usubjid", "qnam", "qval")
        .agg(
            count("*").alias("n_rows"),
            F.min(INPUT_ORDER_COLUMN).alias("first_seen"),
            F.max(INPUT_ORDER_COLUMN).alias("last_seen"),
        )
    )
    return (
        value_counts_df.groupBy("usubjid", "qnam")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_values"),
            min_by("qval", "first_seen").alias("kept_value"),
            max_by("qval", "last_seen").alias("last_value"),
        )
        .where(col("n_values") > 1)
    )


def audit_links(domains: Mapping[str, QualifiedDomain]) -> DataFrame:
    """Find the qualifiers in each table that have an invalid key or no matching parent record."""
    subject_keys = ["table_name", "usubjid"]
    link_keys = ["table_name", "usubjid", "idvar", "key"]

    def union_domains(get_df: Callable[[QualifiedDomain], DataFrame]) -> DataFrame:
        return union_with_source(
            {name: get_df(domain) for name, domain in domains.items()}, "table_name"
        )

    links_df = union_domains(_links)
    parent_keys_df = union_domains(_get_parent_keys)
    subjects_df = union_domains(lambda domain: domain.parent.select("usubjid"))
    matched = lit(True)
    invalid_df = salted_join(
        links_df, parent_keys_df.distinct().withColumn("has_target", matched), link_keys
    ).where(col("flaw").isNotNull() | col("has_target").isNull())
    orphan_reason = when(col("has_subject"), "no_record").otherwise("no_subject")
    known_subjects_df = subjects_df.distinct().withColumn("has_subject", matched)
    return salted_join(
        invalid_df,
        known_subjects_df,
        subject_keys,
        hot=find_hot_keys(links_df, subject_keys),
    ).select(
        "table_name",
        INPUT_ORDER_COLUMN,
        "usubjid",
        coalesce("flaw", orphan_reason).alias("problem"),
    )


def _links(domain: QualifiedDomain) -> DataFrame:
    """Return each qualifier's join key and any error (``flaw``) detectable before the join."""
    key_types = {
        name.upper(): domain.parent.schema[name].dataType for name in domain.record_keys
    }
    join_keys = {
        name: _to_join_key(try_cast_key("idvarval", dtype), dtype)
        for name, dtype in key_types.items()
    }
    numeric_keys = [
        name for name, dtype in key_types.items() if isinstance(dtype, NumericType)
    ]
    validation_error = first_match(
        [
            (~col("rdomain").eqNullSafe(domain.code), "wrong_domain"),
            (~is_non_empty("qnam"), "no_name"),
            (~col("idvar").isin(SUBJECT_LEVEL_IDVAR, *key_types), "unknown_idvar"),
            (col("idvar").isin(numeric_keys) & col("key").isNull(), "bad_key"),
        ]
    )
    return (
        domain.supp.withColumn("idvar", normalised_idvar())
        .withColumn("key", recode("idvar", join_keys, ""))
        .select(
            INPUT_ORDER_COLUMN,
            "usubjid",
            "idvar",
            "key",
            validation_error.alias("flaw"),
        )
    )


def _get_parent_keys(domain: QualifiedDomain) -> DataFrame:
    """Return every (usubjid, idvar, key) in the parent that a qualifier can reference."""
    join_keys = {SUBJECT_LEVEL_IDVAR: lit("")}
    for name in domain.record_keys:
        join_keys[name.upper()] = _to_join_key(
            col(name), domain.parent.schema[name].dataType
        )
    key_structs = [make_struct(idvar=name, key=key) for name, key in join_keys.items()]
    return domain.parent.select("usubjid", inline(array(*key_structs)))


def _to_join_key(value: Column, data_type: DataType) -> Column:
    return (
        format_number(value)
        if isinstance(data_type, NumericType)
        else value.cast("string")
    )
