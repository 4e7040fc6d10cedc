"""Stateful streaming transformations. Partial aggregation before the shuffle limits key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    unix_date,
    weekday,
)

from trialframe.functions.dates import parse_date
from trialframe.functions.text import is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.skew import HotKeys
from trialframe.plans.subjects import facts
from trialframe.plans.terminology import AE_DISCONTINUATION_REASONS
from trialframe.sources.tables import INGESTION_COLUMNS


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Emit each distinct record once, in the first micro-batch that contains it (update mode).

    Ingestion columns are excluded. ``dropDuplicates`` would shuffle all duplicates of a record to
    one task, whereas an aggregation combines them before the shuffle.
    """
    content_columns = [
        name for name in records.columns if name not in INGESTION_COLUMNS
    ]
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    batch_time = col("batch_time")
    return (
        records.withColumn("batch_time", current_timestamp())
        .groupBy(*content_columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def derive_end_of_study_status(ds: DataFrame) -> DataFrame:
    """Derive each subject's end-of-study status from their latest disposition event so far."""
    return (
        facts.get_final_events(ds.where(is_non_empty("usubjid")))
        .withColumns({INPUT_ORDER_COLUMN: col("final_event")[INPUT_ORDER_COLUMN]})
        .withColumns(facts.derive_end_of_study_columns())
        .drop("final_event")
    )


def count_serious_event_windows(
    ae: DataFrame, weeks: int, late_after_days: int
) -> DataFrame:
    """Count adverse events per study in sliding windows over onset date, starting every Monday.

    Only windows with at least one serious event are returned. Window boundaries are calendar
    dates, so they do not depend on the session time zone.
    """
    onset = col("onset")
    is_serious = col("aeser") == "Y"
    window_starts = [date_sub("monday", 7 * weeks_back) for weeks_back in range(weeks)]
    is_late = datediff(col("loaded_at").cast("date"), onset) > late_after_days
    return (
        ae.withColumn("onset", parse_date("aestdtc"))
        .dropna(subset=["studyid", "onset"])
        .withColumn("monday", date_sub(onset, weekday(onset)))
        .withColumn("window_start", explode(array(*window_starts)))
        .groupBy("studyid", "window_start")
        .agg(
            count("*").alias("n_records"),
            count_if(is_serious).alias("n_serious"),
            count_if(is_serious & is_late).alias("n_late_serious"),
        )
        .where(col("n_serious") > 0)
    )


def match_withdrawals(
    ds: DataFrame,
    ae: DataFrame,
    max_days_before: int,
    min_salts: int,
    hot_salts: HotKeys,
) -> DataFrame:
    """Join each withdrawal or death to the subject's events from up to ``max_days_before`` earlier.

    The join key combines the subject, a date bucket and a salt to spread each subject's events
    across state partitions. Each discontinuation is replicated to the two date buckets it can
    match and to every salt; each event has a single key, so no pair is duplicated. A subject gets
    ``min_salts`` salts, or its weight in ``hot_salts`` if that is greater. All parameters affect
    the state layout and must not change while a checkpoint is in use.
    """
    n_salts = lit(min_salts)
    if hot_salts:
        n_salts = greatest(n_salts, hot_salts.n_salts(sum(hot_salts.weights.values())))

    def get_date_bucket(date_column: str) -> Column:
        return floor(unix_date(date_column) / (max_days_before + 1))

    discontinuations = (
        facts.get_disposition_events(ds)
        .where(
            is_non_empty("usubjid") & col("dsdecod").isin(*AE_DISCONTINUATION_REASONS)
        )
        .select(
            col(INPUT_ORDER_COLUMN).alias("ds_rec_no"), "usubjid", "dsdecod", "eosdt"
        )
        .withColumn(
            "period",
            explode(array(get_date_bucket("eosdt") - 1, get_date_bucket("eosdt"))),
        )
        .withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    )
    events = (
        ae.where(is_non_empty("usubjid"))
        .withColumn("onset", parse_date("aestdtc"))
        .select(
            col(INPUT_ORDER_COLUMN).alias("ae_rec_no"),
            "usubjid",
            "aedecod",
            "onset",
            get_date_bucket("onset").alias("period"),
            pmod(F.hash(INPUT_ORDER_COLUMN), n_salts).alias("salt"),
        )
    )
    days_before = datediff("eosdt", "onset")
    return (
        discontinuations.join(events, ["usubjid", "period", "salt"])
        .where(days_before.between(0, max_days_before))
        .select(
            "ds_rec_no",
            "ae_rec_no",
            "usubjid",
            "dsdecod",
            col("eosdt").alias("exit_date"),
            "aedecod",
            days_before.alias("days_before"),
        )
    )
