"""Event-level analysis tables: ADAE, time to event, episodes and dose at onset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, lit, struct, when

from trialframe.functions.codes import yes_no
from trialframe.functions.dates import inclusive_day_count, parse_date, study_day
from trialframe.functions.text import default_if_empty, is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.intervals import join_covering_interval, merge_intervals
from trialframe.operators.skew import (
    HotKeys,
    find_hot_keys,
    reduce_per_key,
    salted_join,
    repartition_by_keys,
)
from trialframe.plans.events.severity import severity_grade, severity_name
from trialframe.plans.exposure.dosing import get_dosing_intervals
from trialframe.plans.subjects import facts
from trialframe.workspace import checkpoint

_MAX_DATE = "9999-12-31"


def is_treatment_emergent(onset_col: str = "astdt") -> Column:
    """Return a predicate for events that started on or after the subject's first dose."""
    return col(onset_col) >= col("trtsdt")


def add_onset_date(ae: DataFrame) -> DataFrame:
    """Add the onset date as ``astdt``."""
    return ae.withColumn("astdt", parse_date("aestdtc"))


def find_orphan_events(
    ae: DataFrame, subjects: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the events whose subject ID is null or not found in ``subjects``."""
    orphans = salted_join(
        ae, subjects.select("usubjid"), facts.SUBJECT_KEY, "left_anti", hot_keys
    )
    return orphans.select(*ae.columns)


def build_adae(
    ae: DataFrame, dm: DataFrame, ex: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build ADAE: one row per event of a known subject, with arm, dates, study day, duration, flags.

    Events of non-hot subjects are shuffled once, then joined and flagged within their partition.
    Events of hot subjects stay distributed across many tasks. Flags are assigned per record
    number, so if any record number is duplicated, they are joined back to all events on it instead.
    """
    subjects = checkpoint(
        facts.get_unique_subjects(dm)
        .join(facts.derive_treatment_dates(ex), "usubjid", "left")
        .select("usubjid", col("actarm").alias("trta"), "trtsdt")
    )
    passthrough_cols = [INPUT_ORDER_COLUMN, "usubjid", "aeseq", "aedecod", "aesev"]
    dated_events = add_onset_date(ae).select(
        *passthrough_cols, "astdt", parse_date("aeendtc").alias("aendt")
    )
    if hot_keys is None:
        hot_keys = find_hot_keys(ae, facts.SUBJECT_KEY)
    # Each task holds its subjects in memory, so the partition count must scale with both tables.
    n_rows = max(ae.count(), subjects.count())

    def join_and_flag(subset_df: DataFrame, subset_hot_keys: HotKeys) -> DataFrame:
        if subset_hot_keys:
            # Safe to broadcast: at most a few hot keys per shuffle partition, at any table size.
            lookup_df = broadcast(subjects.where(subset_hot_keys.is_hot))
        else:
            lookup_df = repartition_by_keys(
                subjects, *facts.SUBJECT_KEY, n_rows=n_rows
            ).hint("shuffle_hash")
        events = salted_join(
            subset_df, lookup_df, facts.SUBJECT_KEY, "inner", subset_hot_keys
        )
        return (
            _flag_first_occurrences_skewed(events)
            if subset_hot_keys
            else _flag_first_occurrences(events)
        )

    if _has_duplicate_record_numbers(ae, n_rows):
        flagged_df = _flag_first_occurrences_skewed(
            salted_join(dated_events, subjects, facts.SUBJECT_KEY, "inner", hot_keys)
        )
    else:
        flagged_df = reduce_per_key(dated_events, hot_keys, n_rows, join_and_flag)
    duration = inclusive_day_count("astdt", "aendt")
    return flagged_df.select(
        *passthrough_cols,
        "trta",
        "trtsdt",
        "astdt",
        "aendt",
        study_day("astdt", "trtsdt").alias("astdy"),
        when(duration >= 1, duration).alias("adurn"),
        yes_no(is_treatment_emergent()).alias("trtemfl"),
        yes_no(col("first_of_subject")).alias("aoccfl"),
        yes_no(col("first_of_term")).alias("aoccpfl"),
    )


def _has_duplicate_record_numbers(ae: DataFrame, n_rows: int) -> bool:
    """Return whether any record number is duplicated. ``n_rows`` is the approximate row count."""
    # Repartition first: partial aggregation on a nearly unique key would only waste memory.
    record_numbers = repartition_by_keys(
        ae.select(INPUT_ORDER_COLUMN).dropna(), INPUT_ORDER_COLUMN, n_rows=n_rows
    )
    return (
        not record_numbers.groupBy(INPUT_ORDER_COLUMN)
        .count()
        .where(col("count") > 1)
        .isEmpty()
    )


def _flag_first_occurrences(events: DataFrame) -> DataFrame:
    """Flag the first treatment-emergent events as ``first_of_term`` and ``first_of_subject``."""
    first_event = F.min(
        when(is_treatment_emergent(), struct("astdt", INPUT_ORDER_COLUMN))
    )

    def is_first(*keys: str) -> Column:
        return (
            col(INPUT_ORDER_COLUMN)
            == first_event.over(Window.partitionBy(*keys))[INPUT_ORDER_COLUMN]
        )

    # Applying the windows in this order lets them share a single sort.
    term_flagged_df = events.withColumn("first_of_term", is_first("usubjid", "aedecod"))
    return term_flagged_df.withColumn("first_of_subject", is_first("usubjid"))


def _flag_first_occurrences_skewed(events: DataFrame) -> DataFrame:
    """Like :func:`_flag_first_occurrences`, but avoids shuffling a subject's events to one task."""
    first_event = col("first")
    first_occurrences = (
        events.where(is_treatment_emergent())
        .groupBy("usubjid", "aedecod")
        .agg(F.min(struct("astdt", INPUT_ORDER_COLUMN)).alias("first"))
        .select(
            first_event[INPUT_ORDER_COLUMN].alias(INPUT_ORDER_COLUMN),
            lit(True).alias("first_of_term"),
            (
                first_event == F.min(first_event).over(Window.partitionBy("usubjid"))
            ).alias("first_of_subject"),
        )
    )
    return events.join(first_occurrences, INPUT_ORDER_COLUMN, "left")


def build_adtte(
    ae: DataFrame, dm: DataFrame, ex: DataFrame, ds: DataFrame
) -> DataFrame:
    """Build ADTTE: days to each treated subject's first emergent and first serious emergent event.

    Subjects without such an event are censored at their last known dose or disposition date.
    """
    param_filters = {"ANY": lit(True), "SERIOUS": col("aeser") == "Y"}
    onset_dates = (
        add_onset_date(ae)
        .groupBy("usubjid", "astdt")
        .agg(
            *[
                F.min(when(cond, col(INPUT_ORDER_COLUMN))).alias(p)
                for p, cond in param_filters.items()
            ]
        )
    )
    first_event_aggs = [
        F.min(when(col(p).isNotNull(), struct("astdt", col(p).alias("source")))).alias(
            p
        )
        for p in param_filters
    ]
    first_events = (
        onset_dates.join(facts.derive_treatment_dates(ex), "usubjid")
        .where(is_treatment_emergent())
        .groupBy("usubjid")
        .agg(*first_event_aggs)
    )
    last_disposition = (
        facts.get_disposition_events(ds)
        .groupBy("usubjid")
        .agg(F.max("eosdt").alias("eosdt"))
    )
    event = col("event")
    analysis_date = coalesce(event.astdt, "last_seen")
    return (
        facts.get_treated_subjects(dm, ex)
        .join(first_events, "usubjid", "left")
        .join(last_disposition, "usubjid", "left")
        .withColumn("last_seen", greatest("trtsdt", "trtedt", "eosdt"))
        .unpivot(
            ["usubjid", "actarm", "trtsdt", "last_seen"],
            [*param_filters],
            "paramcd",
            "event",
        )
        .select(
            "usubjid",
            "paramcd",
            "actarm",
            analysis_date.alias("adt"),
            inclusive_day_count("trtsdt", analysis_date).alias("aval"),
            event.isNull().cast("int").alias("cnsr"),
            event.source.alias("source_rec_no"),
        )
    )


def collapse_episodes(ae: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent records for the same subject and term into episodes."""
    intervals = (
        add_onset_date(ae)
        .where(
            is_non_empty("usubjid") & is_non_empty("aedecod") & col("astdt").isNotNull()
        )
        .select(
            "usubjid",
            "aedecod",
            col("astdt").alias("start_date"),
            greatest("astdt", parse_date("aeendtc")).alias("end_date"),
            lit(1).alias("n_records"),
            severity_grade().alias("grade"),
        )
    )
    aggregations = {"n_records": F.sum, "grade": F.max}
    return merge_intervals(intervals, ["usubjid", "aedecod"], aggregations).select(
        "usubjid",
        "aedecod",
        col("run_no").alias("episode_no"),
        "start_date",
        "end_date",
        "n_records",
        severity_name("grade").alias("worst_aesev"),
    )


def add_dose_at_onset(ae: DataFrame, ex: DataFrame) -> DataFrame:
    """Join each event to the most recently started dosing record that covers its onset date.

    A dosing record without an end date is treated as open-ended.
    """
    events = add_onset_date(ae).select(INPUT_ORDER_COLUMN, "usubjid", "astdt")
    intervals = get_dosing_intervals(
        ex.withColumn("exendtc", default_if_empty("exendtc", _MAX_DATE))
    )
    dose_struct = struct("start_date", INPUT_ORDER_COLUMN, "extrt", "exdose")
    matched_dose = col("winner")
    return join_covering_interval(
        events, intervals, facts.SUBJECT_KEY, "astdt", dose_struct
    ).select(
        INPUT_ORDER_COLUMN,
        "usubjid",
        "astdt",
        matched_dose[INPUT_ORDER_COLUMN].alias("ex_rec_no"),
        matched_dose.extrt.alias("extrt"),
        matched_dose.exdose.alias("exdose"),
        inclusive_day_count(matched_dose.start_date, "astdt").alias("interval_day"),
    )
