"""Medical review listings: events for safety narratives and inconsistent term coding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trialframe.functions.text import is_non_empty, normalise_wording
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.joins import semi_join
from trialframe.operators.keys import keep_first_per_key
from trialframe.plans.subjects.facts import SUBJECT_KEY, get_disposition_events
from trialframe.plans.terminology import AE_DISCONTINUATION_REASONS, FATAL


def list_narrative_events(ae: DataFrame, ds: DataFrame) -> DataFrame:
    """Return all AEs of subjects who had a serious or fatal AE, died, or discontinued for an AE."""
    serious_events = ae.where((col("aeser") == "Y") | (col("aeout") == FATAL))
    discontinuations = get_disposition_events(ds).where(
        col("dsdecod").isin(*AE_DISCONTINUATION_REASONS)
    )
    subjects = (
        serious_events.select("usubjid")
        .union(discontinuations.select("usubjid"))
        .where(is_non_empty("usubjid"))
    )
    return semi_join(ae.drop("domain", "loaded_at"), subjects, SUBJECT_KEY)


def find_coding_conflicts(ae: DataFrame) -> DataFrame:
    """Return codings that differ from the most frequent one for each study and verbatim term."""
    group_keys = ["studyid", "wording"]
    coding_counts = (
        ae.withColumn("wording", normalise_wording("aeterm"))
        .where(is_non_empty("wording") & is_non_empty("aedecod"))
        .groupBy(*group_keys, "aedecod")
        .agg(
            count("*").alias("n_records"),
            F.min(INPUT_ORDER_COLUMN).alias("first_rec_no"),
        )
    )
    most_frequent = keep_first_per_key(
        coding_counts, group_keys, [-col("n_records"), "first_rec_no"]
    ).select(
        *group_keys,
        col("aedecod").alias("usual_term"),
        col("n_records").alias("n_usual"),
    )
    return coding_counts.join(most_frequent, group_keys).where(
        col("aedecod") != col("usual_term")
    )
