"""Ingest transport files as they arrive and track the loaded files in a ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, struct, when

from trialframe.errors import MissingInputError
from trialframe.operators.reshape import create_literal_df
from trialframe.operators.skew import salted_join
from trialframe.plans.transport.domains import unpack_records
from trialframe.sources.stored import StoredTable
from trialframe.sources.xpt import Deliveries, TransportFiles, cells
from trialframe.sources.xpt.reader import STATUS_OK
from trialframe.workspace import checkpoint, scratch_folder

_DATASET_KEYS = ("folder", "file_name")
_DATASET_SCHEMA = "folder string, file_name string"


@dataclass(frozen=True)
class IngestedFiles:
    """The records, ledger and quarantine tables under ``path``.

    Records are keyed by study and dataset and tagged with their file id. The ledger identifies the
    current file and is committed last, so a redelivery atomically replaces all earlier records of
    its dataset. Superseded records are dropped when their batches are next compacted.
    """

    spark: SparkSession
    path: str

    @property
    def quarantine(self) -> StoredTable:
        """The table of invalid files, with their raw bytes and ``status``."""
        return StoredTable(self.spark, f"{self.path}/quarantine")

    def exists(self) -> bool:
        """Return whether any batch has been committed to the ledger."""
        return self._ledger.exists()

    def read(self) -> DataFrame:
        """Return the ledger: delivery and rejection counts and the loaded file for each dataset."""
        loaded = col("loaded")
        return self._ledger.read().select(
            *_DATASET_KEYS,
            "n_deliveries",
            "n_rejected",
            loaded.file_id.alias("loaded_file_id"),
            loaded.n_rows.alias("n_rows"),
            loaded.n_subjects.alias("n_subjects"),
        )

    def current_records(self) -> DataFrame:
        """Return the packed records from the latest valid delivery of each dataset."""
        return self._only_loaded(self._records.read())

    def table(self, folder: str, file_name: str) -> DataFrame:
        """Return the current version of one study's dataset as a typed table."""
        key_df = create_literal_df(
            self.spark, [(folder, file_name.lower())], _DATASET_SCHEMA
        )
        entry = self._ledger.read(only=key_df).first()
        if entry is None or entry.loaded is None:
            raise MissingInputError(
                f"study {folder} has had no sound delivery of {file_name}"
            )
        records = self._records.read(only=key_df).where(
            col("file_id") == entry.loaded.file_id
        )
        return unpack_records(records, entry.loaded.variables)

    def add(self, deliveries: DataFrame, batch_id: int | str) -> None:
        """Validate, decode and commit a batch of delivered files. Idempotent per ``batch_id``."""
        if self._ledger.has_batch(batch_id):
            return
        with scratch_folder(self.spark, "xpt-blocks") as staging_path:
            files = TransportFiles.stage(
                Deliveries.from_table(deliveries), path=staging_path
            )
            catalogue = files.catalogue.withColumn("file_name", col("dataset"))
            invalid_files = catalogue.where(col("status") != STATUS_OK).select(
                "file_id", "status"
            )
            # Without a hint, Spark would broadcast the file contents based on their compressed size.
            invalid_files = invalid_files.hint(
                "broadcast" if files.has_few_headers else "merge"
            )
            self.quarantine.write(batch_id, deliveries.join(invalid_files, "file_id"))

            entries = checkpoint(self._book(files, catalogue))
            files_to_load = catalogue.join(
                entries.select("loaded.file_id"), "file_id", "left_semi"
            )
            records = files.raw_records(
                files_to_load, [*_DATASET_KEYS, "file_id", "places"]
            )
            packed_records = records.withColumn("cells", cells.all_cells()).drop(
                "places", "record"
            )
            self._records.write(batch_id, packed_records, prune=self._only_loaded)
            self._ledger.write(batch_id, entries)

    def _only_loaded(self, records: DataFrame) -> DataFrame:
        loaded_ids = self._ledger.read().select("loaded.file_id")
        return salted_join(
            records, loaded_ids, ["file_id"], "left_semi", spread_by=["row_no"]
        )

    def _book(self, files: TransportFiles, catalogue: DataFrame) -> DataFrame:
        """Build the updated ledger rows for the datasets in this batch."""
        subject_counts = (
            files.records(catalogue, ["usubjid"], keep=["file_id"], convert=True)
            .groupBy("file_id")
            .agg(count_distinct("usubjid").alias("n_subjects"))
        )
        is_valid = col("status") == STATUS_OK
        loaded = struct("file_id", "n_rows", "n_subjects", "variables")
        entries = (
            catalogue.join(subject_counts, "file_id", "left")
            .fillna(0, ["n_subjects"])
            .select(
                *_DATASET_KEYS,
                lit(1).alias("n_deliveries"),
                (~is_valid).cast("int").alias("n_rejected"),
                when(is_valid, loaded).alias("loaded"),
            )
        )
        if self._ledger.exists():
            affected_keys = catalogue.select(*_DATASET_KEYS).distinct()
            entries = entries.unionByName(self._ledger.read(only=affected_keys))
        return entries.groupBy(*_DATASET_KEYS).agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            F.sum("n_rejected").alias("n_rejected"),
            max_by("loaded", "loaded.file_id").alias("loaded"),
        )

    @property
    def _ledger(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/ledger", _DATASET_KEYS)

    @property
    def _records(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/records", _DATASET_KEYS, unique=False
        )
