"""Join each study's adverse events to its demographics, keeping all variables from both files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    map_filter,
    size,
    upper,
    when,
    zip_with,
)

from trialframe.errors import DataError, MissingInputError
from trialframe.functions.basics import make_struct
from trialframe.functions.codes import any_of, first_match
from trialframe.operators.joins import left_join
from trialframe.operators.ordering import get_top_rows
from trialframe.operators.qualifiers import disambiguate_name_array
from trialframe.plans.transport.domains import RESERVED_NAMES, unpack_records
from trialframe.plans.transport.folders import StudyFolders, file_name
from trialframe.sources.csv import write_csv_per_group
from trialframe.sources.tables import write_table
from trialframe.sources.xpt import Deliveries, cells
from trialframe.sources.xpt.reader import STATUS_OK
from trialframe.workspace import scratch_folder

MERGED = "merged"
_JOIN_KEY = "USUBJID"


@dataclass(frozen=True)
class MergedEvents:
    """Persisted merge output: one ``manifest`` row per study, and all studies' ``records``."""

    manifest: DataFrame
    records: DataFrame

    @classmethod
    def merge(cls, deliveries: Deliveries, path: str) -> MergedEvents:
        """Left join events to demographics by subject, overwriting any previous output.

        An event appears once per matching demographics record, or once if it has no match.
        """
        with scratch_folder(deliveries.files.sparkSession, "xpt-blocks") as staging_dir:
            folders = StudyFolders.stage(deliveries, ["ae", "dm"], staging_dir)
            studies = folders.studies.withColumn("status", _merge_status())
            joined = _join_ae_with_dm(folders, studies.where(col("status") == MERGED))
            # Sort so that single-study reads can skip the row groups of other studies.
            records = write_table(
                joined.sortWithinPartitions("folder"), f"{path}/records"
            )
        return cls(
            write_table(_build_manifest(studies, records), f"{path}/manifest"), records
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> MergedEvents:
        """Read the output of a previous merge from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/manifest"),
            spark.read.parquet(f"{path}/records"),
        )

    def table(self, folder: str) -> DataFrame:
        """Return one study's merged table: the AE ``rec_no``, AE variables, then DM variables."""
        entry = self.manifest.where(col("folder") == folder).first()
        if entry is None:
            raise MissingInputError(f"there is no study {folder}")
        if entry.status != MERGED:
            raise DataError(f"study {folder} could not be merged: {entry.status}")
        return unpack_records(
            self.records.where(col("folder") == folder), entry.columns
        )

    def export_preview(self, n: int, path: str) -> None:
        """Write the first ``n`` rows of each merged table, in input order, as CSV."""
        preview = get_top_rows(
            self.records, ["row_no", "dm_row_no"], n, "line_no", ["folder"]
        )
        headers = self.manifest.where(col("status") == MERGED).withColumns(
            {"names": col("columns.name"), "n_rows": least("n_merged", lit(n))}
        )
        write_csv_per_group(
            headers, preview.withColumn("row_no", col("line_no")), ["folder"], path
        )


def _merge_status() -> Column:
    files = col("ae"), col("dm")
    return first_match(
        [
            (any_of(file.isNull() for file in files), "missing"),
            (any_of(file.status != STATUS_OK for file in files), "unreadable"),
            (
                any_of(
                    cells.place_of(_JOIN_KEY, file.places).isNull() for file in files
                ),
                "no_key",
            ),
        ],
        MERGED,
    )


def _join_ae_with_dm(folders: StudyFolders, studies: DataFrame) -> DataFrame:
    def read_dataset(dataset: str, positions: Column, *extra_columns: str) -> DataFrame:
        entries = studies.select(
            "folder", f"{dataset}.*", size("dm.places").alias("dm_width")
        )
        derived = {f"{dataset}_cells": cells.all_cells(positions)}
        return folders.files.only(file_name(dataset)).records(
            entries,
            ["usubjid"],
            [],
            ["folder", *extra_columns],
            True,
            derived,
            using=["places"],
        )

    ae = read_dataset("ae", col("places"), "dm_width")
    dm = read_dataset("dm", map_filter("places", lambda name, _: name != _JOIN_KEY))
    null_padding = array_repeat(lit(None).cast("string"), col("dm_width") - 1)
    return left_join(
        ae, dm.withColumnRenamed("row_no", "dm_row_no"), ["folder", "usubjid"]
    ).select(
        "folder",
        "usubjid",
        "row_no",
        "dm_row_no",
        concat("ae_cells", coalesce("dm_cells", null_padding)).alias("cells"),
    )


def _build_manifest(studies: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy("folder").agg(
        count_if(isnull("dm_row_no")).alias("n_unmatched"),
        count("*").alias("n_merged"),
        count_distinct("usubjid").alias("n_subjects"),
    )
    dm_variables = F.filter(
        "dm.variables", lambda variable: upper(variable["name"]) != _JOIN_KEY
    )
    variables = concat("ae.variables", dm_variables)
    names = disambiguate_name_array(variables["name"], RESERVED_NAMES)
    summary_exprs = {
        "n_events": col("ae.n_rows"),
        "n_unmatched": coalesce("n_unmatched", lit(0)),
        "n_merged": coalesce("n_merged", lit(0)),
        "n_columns": size(variables),
        "n_subjects": coalesce("n_subjects", lit(0)),
        "columns": zip_with(
            names, variables, lambda n, v: make_struct(name=n, is_text=v.is_text)
        ),
    }
    summary_columns = [
        when(col("status") == MERGED, c).alias(name)
        for name, c in summary_exprs.items()
    ]
    return studies.join(counts, "folder", "left").select(
        "folder", "status", *summary_columns
    )
