"""Load complete studies and expose their domains as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from trialframe.errors import DataError, MissingInputError
from trialframe.plans.transport.domains import (
    LOADED,
    TABLE_KEYS,
    MergedDomains,
    get_dataset_names,
    unpack_records,
)
from trialframe.plans.transport.folders import StudyFolders
from trialframe.sources.tables import write_table
from trialframe.sources.xpt import Deliveries
from trialframe.workspace import generate_temp_path, scratch_folder


@dataclass(frozen=True)
class LoadedStudies:
    """Persisted load output: one ``manifest`` row per table, and the ``records`` of all tables."""

    manifest: DataFrame
    records: DataFrame

    @classmethod
    def load(
        cls, deliveries: Deliveries, domains: Sequence[str], path: str
    ) -> LoadedStudies:
        """Load the given domains of every study into ``path``, overwriting any previous load."""
        domains = [domain.upper() for domain in domains]
        with scratch_folder(deliveries.files.sparkSession, "xpt-blocks") as staging_dir:
            folders = StudyFolders.stage(
                deliveries, get_dataset_names(domains), staging_dir
            )
            merged = MergedDomains.plan(folders, domains)
            records = merged.widen(merged.parents(domains))
            # Sort so that single-study reads can skip the row groups of other studies.
            sorted_records = records.sortWithinPartitions(
                "domain_code", "folder", "row_no"
            )
            records = write_table(
                sorted_records, f"{path}/records", partition_by=["domain_code"]
            )
        filled_counts = records.groupBy(*TABLE_KEYS).agg(
            F.sum("n_filled").alias("n_filled")
        )
        n_filled = when(col("status") == LOADED, coalesce("n_filled", lit(0)))
        manifest = merged.manifest.join(filled_counts, list(TABLE_KEYS), "left").select(
            *TABLE_KEYS,
            "status",
            "n_rows",
            "n_added",
            n_filled.alias("n_filled"),
            "columns",
        )
        return cls(write_table(manifest, f"{path}/manifest"), records)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LoadedStudies:
        """Read the output of a previous load from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/manifest"),
            spark.read.parquet(f"{path}/records"),
        )

    def table(self, folder: str, domain: str) -> DataFrame:
        """Return one study's domain: ``rec_no``, the parent columns, then the qualifier columns."""
        predicate = (col("folder") == folder) & (col("domain_code") == domain.upper())
        entry = self.manifest.where(predicate).first()
        if entry is None or entry.status == "missing":
            raise MissingInputError(f"study {folder} has no {domain}")
        if entry.status != LOADED:
            raise DataError(
                f"{domain} of study {folder} could not be loaded: {entry.status}"
            )
        return unpack_records(self.records.where(predicate), entry.columns)


def load_study(
    spark: SparkSession, folder: str, domains: Sequence[str]
) -> dict[str, DataFrame]:
    """Load the single study in ``folder``. Domain files are required; SUPP files are optional."""
    deliveries = Deliveries.at(spark, folder)
    folder_names = [row.folder for row in deliveries.folders.distinct().take(2)]
    if len(folder_names) != 1:
        raise MissingInputError(
            f"{folder} must hold the transport files of exactly one study"
        )
    loaded = LoadedStudies.load(deliveries, domains, generate_temp_path(spark, "study"))
    return {domain: loaded.table(folder_names[0], domain) for domain in domains}
