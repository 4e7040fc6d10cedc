"""Read pooled domains with their supplemental qualifiers merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialframe.operators.qualifiers import MergeLevel, attach_qualifiers
from trialframe.sources.tables import domain_table, has_table, read_domain


def read_merged_domain(
    spark: SparkSession,
    data_dir: str,
    domain: str,
    level: MergeLevel = "auto",
    strict: bool = True,
) -> DataFrame:
    """Read a required domain and merge in its qualifier table, if one exists."""
    parent_df = read_domain(spark, data_dir, domain)
    supp_domain = f"supp{domain}"
    if not has_table(spark, data_dir, domain_table(supp_domain)):
        return parent_df
    supp_df = read_domain(spark, data_dir, supp_domain)
    return attach_qualifiers(
        parent_df, supp_df, domain, level=level, strict=strict
    ).table
