"""Adverse event record counts after a left join to demographics.

Each event matches every demographics row with its subject ID, and unmatched events are kept once.
Only :func:`add_demographics` computes the full join. The reports multiply per-subject counts
instead, so a subject with many events or demographics rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when

from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.counts import get_top_values, value_counts
from trialframe.operators.joins import left_join
from trialframe.operators.ordering import get_top_rows


def add_demographics(ae: DataFrame, dm: DataFrame) -> DataFrame:
    """Left join demographics, suffixing shared columns with ``_x`` (event) and ``_y`` (subject)."""
    return left_join(ae.drop("loaded_at"), dm.drop("loaded_at"), ["usubjid"])


def preview_merge(ae: DataFrame, dm: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` joined rows in input order without computing the full join."""
    order_cols = [INPUT_ORDER_COLUMN, "dm_rec_no"]
    events = (
        ae.select(INPUT_ORDER_COLUMN, "usubjid", "aedecod", "aesev")
        .orderBy(INPUT_ORDER_COLUMN)
        .limit(n)
    )
    # The limit is safe: an event whose matches it drops sorts after the first n rows anyway.
    matches = (
        dm.select(
            "usubjid",
            col(INPUT_ORDER_COLUMN).alias("dm_rec_no"),
            "age",
            "sex",
            "actarm",
        )
        .join(broadcast(events).select(INPUT_ORDER_COLUMN, "usubjid"), "usubjid")
        .drop("usubjid")
        .orderBy(*order_cols)
        .limit(n)
    )
    joined_df = events.join(broadcast(matches), INPUT_ORDER_COLUMN, "left")
    return get_top_rows(joined_df, order_cols, n, "row_no").select(
        "row_no", *events.columns, "age", "sex", "actarm"
    )


def summarise_merge(ae: DataFrame, dm: DataFrame) -> DataFrame:
    """Return one row counting events, joined rows, subjects, and unmatched and multi-match events."""
    n_events = col("n_events")
    n_matches = col("n_matches")
    totals = {
        "n_events": F.sum(n_events),
        "n_merged": F.sum("n_merged"),
        "n_subjects": count("usubjid"),
        "n_unmatched": F.sum(when(n_matches.isNull(), n_events)),
        "n_multiplied": F.sum(when(n_matches > 1, n_events)),
    }
    return _join_subject_counts(ae, dm, [], [], []).agg(
        *[coalesce(total, lit(0)).alias(name) for name, total in totals.items()]
    )


def count_merged(
    ae: DataFrame, dm: DataFrame, event_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Count joined records (``n``) by ``event_cols`` and actual arm, including null values.

    The ``within`` columns are added to both the join key and the grouping key.
    """
    return (
        _join_subject_counts(ae, dm, within, event_cols, ["actarm"])
        .groupBy(*within, *event_cols, "actarm")
        .agg(F.sum("n_merged").alias("n"))
    )


def count_severities(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count records per severity from the output of :func:`count_merged`."""
    return value_counts(counts, *within, "aesev", weight="n")


def count_top_terms(counts: DataFrame, k: int, within: Sequence[str] = ()) -> DataFrame:
    """Count records per arm for the overall top ``k`` terms in :func:`count_merged` output.

    Records without an arm count toward the term ranking but produce no output row.
    """
    term_keys = [*within, "aedecod"]
    top_terms = get_top_values(counts, "aedecod", k, within, weight="n").select(
        *term_keys, col("rank").alias("term_rank"), col("n").alias("term_total")
    )
    return top_terms.join(
        value_counts(counts, *term_keys, "actarm", weight="n"), term_keys
    )


def _join_subject_counts(
    ae: DataFrame,
    dm: DataFrame,
    within: Sequence[str],
    event_cols: Sequence[str],
    subject_cols: Sequence[str],
) -> DataFrame:
    join_keys = [*within, "usubjid"]
    event_counts = ae.groupBy(*join_keys, *event_cols).agg(count("*").alias("n_events"))
    match_counts = dm.groupBy(*join_keys, *subject_cols).agg(
        count("*").alias("n_matches")
    )
    n_merged = col("n_events") * coalesce("n_matches", lit(1))
    return event_counts.join(match_counts, join_keys, "left").withColumn(
        "n_merged", n_merged
    )
