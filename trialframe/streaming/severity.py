"""Running counts of adverse event records by study, actual arm and severity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from trialframe.plans.events.analysis import find_orphan_events
from trialframe.sources.stored import StoredTable
from trialframe.workspace import checkpoint

_GROUP_KEYS = ("studyid", "actarm", "aesev")


@dataclass(frozen=True)
class SeverityCounts:
    """Sink that maintains counts under ``path``, given a static table with one row per subject.

    The stored counts serve as the state. This allows each batch to be pre-aggregated by subject
    before the join to demographics, whereas a stream-static join would process every event row.
    """

    subjects: DataFrame
    path: str

    @property
    def counts(self) -> StoredTable:
        """Table of ``n`` and ``last_loaded_at`` per study, actual arm and severity."""
        return StoredTable(
            self.subjects.sparkSession, f"{self.path}/counts", _GROUP_KEYS
        )

    @property
    def quarantine(self) -> StoredTable:
        """Table of events with no matching subject."""
        return StoredTable(self.subjects.sparkSession, f"{self.path}/quarantine")

    def exists(self) -> bool:
        """Return whether any batch has been counted."""
        return self.counts.exists()

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.counts.read()

    def add(self, events: DataFrame, batch_id: int | str) -> None:
        """Merge a batch of events into the running counts, skipping batches already processed."""
        if self.counts.has_batch(batch_id):
            return
        self.quarantine.write(batch_id, find_orphan_events(events, self.subjects))
        subject_counts = events.groupBy("usubjid", "aesev").agg(
            count("*").alias("n"), F.max("loaded_at").alias("last_loaded_at")
        )
        group_counts = _sum_counts(subject_counts.join(self.subjects, "usubjid"))
        if self.counts.exists():
            group_counts = checkpoint(group_counts)
            group_counts = _sum_counts(
                group_counts.unionByName(self.counts.read(only=group_counts))
            )
        self.counts.write(batch_id, group_counts)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.dropna(subset=list(_GROUP_KEYS))
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("n").alias("n"), F.max("last_loaded_at").alias("last_loaded_at"))
    )
