"""Incremental refresh of a stored ADSL from deliveries of new and late-arriving source rows.

ADSL depends on a subject's source rows only through min and max aggregates. These facts are
stored alongside the table, so a delivery is merged with one stored row per affected subject, and
earlier deliveries are never reread.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when

from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.reshape import union_tables
from trialframe.plans.deliveries import make_batch_name
from trialframe.plans.subjects import facts
from trialframe.plans.subjects.adsl import AdslSources, derive_variables
from trialframe.plans.subjects.spec import DEFAULT_SPEC, SOURCE_COLUMNS, AdslSpec
from trialframe.sources.stored import StoredTable
from trialframe.workspace import checkpoint


@dataclass(frozen=True)
class AdslStore:
    """An ADSL stored under ``path``, equivalent to a full build of all rows delivered so far."""

    spark: SparkSession
    path: str
    spec: AdslSpec = DEFAULT_SPEC

    def read(self) -> DataFrame:
        """Return the current table; ``last_changed`` is the delivery that last changed each row."""
        return self._table("adsl").read()

    def apply(self, delivery_no: int, delivery: AdslSources) -> None:
        """Upsert or delete the subjects affected by a delivery.

        A completed delivery is skipped unless its facts have changed, and an interrupted one is
        resumed. Rows already applied under any delivery number have no effect.
        """
        facts_table = self._table("facts")
        adsl_table = self._table("adsl")
        updated_facts = checkpoint(self._merge(self._facts_in(delivery)))
        # Deriving the batch name from the facts saves a pass over the sources. Hashing skips nulls,
        # so serialise to JSON to preserve which column each value is in.
        batch_name = make_batch_name(
            delivery_no, updated_facts.select(to_json(struct("*")).alias("facts"))
        )
        if adsl_table.has_batch(batch_name):
            return
        existing_facts = updated_facts.limit(0)
        if facts_table.exists():
            existing_facts = checkpoint(facts_table.read(only=updated_facts))
            updated_facts = checkpoint(
                self._merge(union_tables([updated_facts, existing_facts]))
            )
        facts_table.write(batch_name, updated_facts)

        changes = self._derive(updated_facts).withColumn(
            "last_changed", lit(delivery_no)
        )
        if adsl_table.exists():
            # Facts are written first, so only subjects with existing facts can be in the table.
            stored_rows = adsl_table.read(only=existing_facts, mostly_stored=True)
            stored_rows = stored_rows.select("usubjid", self._row().alias("_stored"))
            new_row = when(col("_is_subject"), self._row())
            changes = changes.join(stored_rows, "usubjid", "left").where(
                ~new_row.eqNullSafe(col("_stored"))
            )
        else:
            changes = changes.where("_is_subject")
        changes = changes.select(*self.spec.columns, "last_changed", "_is_subject")
        adsl_table.write(batch_name, changes, keep_column="_is_subject")

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", facts.SUBJECT_KEY)

    def _row(self) -> Column:
        return struct(*self.spec.columns)

    def _facts_in(self, delivery: AdslSources) -> DataFrame:
        """Union the facts from each source; order-dependent values sort by input order."""
        ordered_value = when(
            col("qval").isNotNull(), struct(INPUT_ORDER_COLUMN, "qval")
        )
        demographics = delivery.dm.dropna(subset=["usubjid"]).select(
            "usubjid",
            struct(INPUT_ORDER_COLUMN, *SOURCE_COLUMNS["dm"]).alias("first_dm"),
            col(INPUT_ORDER_COLUMN).alias("last_dm_rec_no"),
        )
        return union_tables(
            [
                demographics,
                facts.derive_treatment_dates(delivery.ex),
                facts.get_final_events(delivery.ds),
                facts.pivot_flag_qualifiers(
                    delivery.suppdm.withColumn("qval", ordered_value), self.spec.flags
                ),
            ]
        )

    def _merge(self, partial_facts: DataFrame) -> DataFrame:
        """Aggregate facts per subject. The merge is idempotent."""
        min_cols = ["first_dm", "trtsdt", "final_event", *self.spec.flags.values()]
        max_cols = ["last_dm_rec_no", "trtedt"]
        return partial_facts.groupBy("usubjid").agg(
            *[F.min(name).alias(name) for name in min_cols],
            *[F.max(name).alias(name) for name in max_cols],
        )

    def _derive(self, subject_facts: DataFrame) -> DataFrame:
        first_dm = col("first_dm")
        flattened_cols = {
            name: first_dm[name] for name in SOURCE_COLUMNS["dm"] if name != "usubjid"
        }
        flattened_cols |= {name: col(name).qval for name in self.spec.flags.values()}
        has_single_dm_row = first_dm[INPUT_ORDER_COLUMN] == col("last_dm_rec_no")
        flattened_cols["_is_subject"] = has_single_dm_row.eqNullSafe(True)
        return derive_variables(subject_facts.withColumns(flattened_cols), self.spec)
