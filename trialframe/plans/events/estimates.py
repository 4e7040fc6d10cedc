"""Single-pass approximate aggregations over events that shuffle only fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    trim,
    when,
)

from trialframe.functions.codes import recode
from trialframe.functions.dates import inclusive_day_count, parse_date
from trialframe.functions.text import is_non_empty, normalise_wording
from trialframe.operators.statistics import QUARTILES

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_LOG2_REGISTERS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Frequent-item sketches are pre-merged in this many groups, so no single task merges all of them.
SKETCH_MERGE_GROUPS = 256


def estimate_subjects(ae: DataFrame) -> DataFrame:
    """Count records and estimate distinct subjects per term, per body system and overall."""
    sketches_df = (
        ae.where(is_non_empty("usubjid"))
        .groupBy("aedecod", "aebodsys")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("usubjid", HLL_LOG2_REGISTERS).alias("subjects"),
        )
    )
    rollup_df = sketches_df.groupingSets(
        [["aedecod"], ["aebodsys"], []], "aedecod", "aebodsys"
    ).agg(
        recode(grouping_id(), {1: "term", 2: "system"}, "all").alias("row_kind"),
        F.sum("n").alias("n_records"),
        hll_sketch_estimate(hll_union_agg("subjects")).alias("approx_subjects"),
    )
    category = when(col("row_kind") == "all", "").otherwise(
        coalesce("aedecod", "aebodsys")
    )
    return rollup_df.select(
        "row_kind", category.alias("category"), "n_records", "approx_subjects"
    ).dropna(subset=["category"])


def estimate_duration_quartiles(ae: DataFrame) -> DataFrame:
    """Compute the exact range and approximate quartiles of event duration in days, per term."""
    duration_days = inclusive_day_count(parse_date("aestdtc"), parse_date("aeendtc"))
    quartiles = percentile_approx("days", list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        ae.select("aedecod", duration_days.alias("days"))
        .where(col("aedecod").isNotNull() & (col("days") >= 1))
        .groupBy("aedecod")
        .agg(
            count("*").alias("n"),
            F.min("days").alias("min_days"),
            *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max("days").alias("max_days"),
        )
    )


def estimate_frequent_verbatims(ae: DataFrame, min_share: float) -> DataFrame:
    """Return all verbatim terms found in at least ``min_share`` of rows, and none below half that.

    The Misra-Gries sketch has an error of at most 3.5 / (items tracked) of the row count. It is
    sized to keep the error under a quarter of ``min_share``, and the filter threshold is midway
    between ``min_share / 2`` and ``min_share``.
    """
    max_items_tracked = lit(math.ceil(16 / min_share))
    k = lit(math.ceil(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("wording"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        ae.where(is_non_empty(trim("aeterm")))
        .select(
            normalise_wording("aeterm").alias("wording"),
            pmod(spark_partition_id(), SKETCH_MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        # Group by a constant: a global aggregate would attempt the merge even on empty input.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(inline(top_items), "n_total")
        .toDF("wording", "approx_n", "n_total")
        .where(col("approx_n") >= 0.75 * min_share * col("n_total"))
    )
