"""Upserts and version history (SCD Type 2) for redelivered or corrected event records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct

from trialframe.functions.text import is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.keys import keep_last_per_key
from trialframe.operators.ordering import (
    WindowFn,
    lead,
    row_number,
    lag,
    apply_window_steps,
)
from trialframe.operators.reshape import union_tables
from trialframe.operators.skew import find_hot_keys, reduce_per_key
from trialframe.plans.deliveries import make_batch_name
from trialframe.sources.stored import StoredTable
from trialframe.workspace import checkpoint

RECORD_KEY = ("usubjid", "aeseq")
ARRIVAL_ORDER = ("loaded_at", INPUT_ORDER_COLUMN)
# A change in any of these columns creates a new version.
AUDITED_COLUMNS = ("aedecod", "aesev", "aeser", "aeout", "aestdtc", "aeendtc")


def has_event_key() -> Column:
    """Return a predicate for rows with a complete record key."""
    return is_non_empty("usubjid") & col("aeseq").isNotNull()


def build_version_history(ae: DataFrame) -> DataFrame:
    """Return one row per record version, with its validity period."""
    audited_values = struct(*AUDITED_COLUMNS)

    def assign_versions(df: DataFrame, window_fn: WindowFn) -> DataFrame:
        lagged_df = window_fn(df, {"before": lag(audited_values)})
        changes_df = lagged_df.where(~audited_values.eqNullSafe(col("before"))).drop(
            "before"
        )
        return window_fn(
            changes_df, {"version_no": row_number(), "valid_to": lead("loaded_at")}
        )

    keyed_df = ae.where(has_event_key()).select(
        *RECORD_KEY, *ARRIVAL_ORDER, *AUDITED_COLUMNS
    )
    return apply_window_steps(
        keyed_df, RECORD_KEY, ARRIVAL_ORDER, assign_versions
    ).select(
        *RECORD_KEY,
        col("version_no").cast("int"),
        INPUT_ORDER_COLUMN,
        *AUDITED_COLUMNS,
        col("loaded_at").alias("valid_from"),
        "valid_to",
    )


@dataclass(frozen=True)
class EventStore:
    """Stores the latest version of every event record under ``path``."""

    spark: SparkSession
    path: str

    @property
    def latest(self) -> StoredTable:
        """Table with one row per record, including ``first_loaded_at`` and ``n_received``."""
        return StoredTable(self.spark, f"{self.path}/events", RECORD_KEY)

    @property
    def quarantine(self) -> StoredTable:
        """Table of delivered rows with a missing or incomplete record key."""
        return StoredTable(self.spark, f"{self.path}/quarantine", ARRIVAL_ORDER)

    def apply(self, delivery: int | str, df: DataFrame) -> None:
        """Upsert a delivery idempotently. Deliveries may overlap and be applied in any order.

        Rows are deduplicated by record key, load time and record number.
        """
        batch_name = make_batch_name(delivery, df)
        if self.latest.has_batch(batch_name):
            return
        self.quarantine.write(batch_name, df.where(~has_event_key()))
        value_cols = [
            name for name in df.columns if name not in (*RECORD_KEY, "domain")
        ]
        incoming_df = df.where(has_event_key()).select(*RECORD_KEY, *value_cols)

        receipts = StoredTable(
            self.spark, f"{self.path}/receipts", RECORD_KEY, unique=False
        )
        is_initial_load = not receipts.exists()
        row_ids = incoming_df.select(*RECORD_KEY, *ARRIVAL_ORDER)
        receipts.write(batch_name, row_ids, prune=DataFrame.distinct)
        # Steps that need only the keys read them from the receipts to avoid rescanning the source.
        batch_keys = receipts.read_batch(batch_name).select(*RECORD_KEY)

        versions_df = incoming_df.withColumn("_has_values", lit(True))
        if not is_initial_load:
            prior_receipts = checkpoint(
                receipts.read(only=batch_keys, except_batch=batch_name)
            )
            if self.latest.exists():
                # Receipts are written first, so only keys with a prior receipt can already exist.
                existing_keys = checkpoint(
                    prior_receipts.select(*RECORD_KEY).distinct()
                )
                existing_df = self.latest.read(only=existing_keys, mostly_stored=True)
                versions_df = versions_df.union(
                    existing_df.select(*incoming_df.columns, lit(True))
                )
            versions_df = union_tables(
                [versions_df, prior_receipts.withColumn("_has_values", lit(False))]
            )

        hot_keys = find_hot_keys(batch_keys, RECORD_KEY)
        merged_df = reduce_per_key(
            versions_df,
            hot_keys,
            batch_keys.count(),
            lambda subset, _: _merge_versions(subset),
        )
        self.latest.write(batch_name, merged_df)


def _merge_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest full row per key, with aggregates over full rows and key-only receipts."""
    return keep_last_per_key(
        versions_df,
        RECORD_KEY,
        ["_has_values", *ARRIVAL_ORDER],
        first_loaded_at=F.min("loaded_at"),
        n_received=count_distinct(struct(*ARRIVAL_ORDER)),
    ).drop("_has_values")
