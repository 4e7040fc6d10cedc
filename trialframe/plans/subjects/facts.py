"""Subject-level facts: each domain aggregated to one row per subject.

Each is a single aggregation on the subject key. Partial aggregation therefore combines duplicate
rows before the shuffle, and the results are co-partitioned, so they join without another shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from trialframe.functions.codes import recode
from trialframe.functions.dates import parse_date
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.keys import (
    date_desc_sort_key,
    find_duplicate_keys,
    filter_unique_keys,
)
from trialframe.operators.reshape import pivot_first
from trialframe.operators.skew import salted_join
from trialframe.plans.terminology import (
    DISCONTINUED,
    DISPOSITION_EVENT,
    ONGOING,
    STUDY_STATUS,
)

SUBJECT_KEY = ("usubjid",)


def get_unique_subjects(dm: DataFrame, keys: Sequence[str] = SUBJECT_KEY) -> DataFrame:
    """Return the demographics rows whose subject key is non-null and occurs exactly once."""
    return filter_unique_keys(dm, keys)


def find_rejected_subjects(dm: DataFrame) -> DataFrame:
    """Return the rows that :func:`get_unique_subjects` excludes, with the reason in ``problem``."""
    rejection_reason = when(col("usubjid").isNull(), "null_usubjid").when(
        col("n_rows").isNotNull(), "repeated_usubjid"
    )
    return (
        salted_join(dm, find_duplicate_keys(dm, SUBJECT_KEY), SUBJECT_KEY)
        .select(*dm.columns, rejection_reason.alias("problem"))
        .where(col("problem").isNotNull())
    )


def derive_treatment_dates(
    ex: DataFrame, keys: Sequence[str] = SUBJECT_KEY
) -> DataFrame:
    """Derive the earliest dose start (``trtsdt``) and latest end (``trtedt``) independently."""
    return (
        ex.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.min(parse_date("exstdtc")).alias("trtsdt"),
            F.max(parse_date("exendtc")).alias("trtedt"),
        )
    )


def get_treated_subjects(dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Return the demographics and treatment dates of subjects with a first dose date."""
    dosed_df = derive_treatment_dates(ex).where(col("trtsdt").isNotNull())
    # Use a sort-merge join: both sides are already partitioned by subject, so a broadcast would
    # not avoid a shuffle, and its size would grow with the pooled data.
    return get_unique_subjects(dm).join(dosed_df.hint("merge"), "usubjid")


def explode_arm_comparisons(
    df: DataFrame, active_arms: Sequence[str], control_arm: str
) -> DataFrame:
    """Set ``comparison`` to each row's active arm, replicating control rows once per active arm."""
    is_control = col("actarm") == control_arm
    comparisons = when(is_control, lit(list(active_arms))).otherwise(array("actarm"))
    is_eligible = col("studyid").isNotNull() & col("actarm").isin(
        control_arm, *active_arms
    )
    return df.where(is_eligible).withColumn("comparison", explode(comparisons))


def get_disposition_events(ds: DataFrame) -> DataFrame:
    """Filter to disposition event records and parse their date as ``eosdt``."""
    return ds.where(col("dscat") == DISPOSITION_EVENT).withColumn(
        "eosdt", parse_date("dsstdtc")
    )


def get_final_events(ds: DataFrame, keys: Sequence[str] = SUBJECT_KEY) -> DataFrame:
    """Return each subject's latest disposition event as the struct ``final_event``.

    Undated events rank last and ties go to the first in input order. The struct sorts in this
    order, so partial results can be merged with ``min``. Also supports streaming DataFrames.
    """
    event = struct(
        date_desc_sort_key("eosdt").alias("recency"),
        INPUT_ORDER_COLUMN,
        "eosdt",
        "dsdecod",
    )
    events_df = get_disposition_events(ds).dropna(subset=list(keys))
    return events_df.groupBy(*keys).agg(F.min(event).alias("final_event"))


def derive_end_of_study_columns() -> dict[str, Column]:
    """Derive the end-of-study date, status and reason from ``final_event``.

    The reason is '' if the event is not a discontinuation, and null if there is no event.
    """
    event = col("final_event")
    status = recode(event.dsdecod, STUDY_STATUS, DISCONTINUED)
    return {
        "eosdt": event.eosdt,
        "eosstt": when(event.isNull(), ONGOING).otherwise(status),
        "dcsreas": when(event.dsdecod.isin(*STUDY_STATUS), "").otherwise(event.dsdecod),
    }


def pivot_flag_qualifiers(
    suppdm: DataFrame, flags: Mapping[str, str], keys: Sequence[str] = SUBJECT_KEY
) -> DataFrame:
    """Pivot the DM qualifiers in ``flags`` into columns, keeping the first non-null value."""
    return pivot_first(
        suppdm.where(col("rdomain") == "DM"), keys, "qnam", "qval", flags
    )
