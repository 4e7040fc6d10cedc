"""Build subject-level tables (ADSL) from transport files and export CSV for all studies at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    format_string,
    inline,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from trialframe.functions.basics import typed_literal, make_struct
from trialframe.functions.codes import recode
from trialframe.functions.dates import parse_date
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.keys import find_duplicate_keys
from trialframe.operators.reshape import union_tables
from trialframe.plans.subjects import adsl
from trialframe.plans.subjects.spec import SOURCE_COLUMNS, AdslSpec
from trialframe.plans.transport.domains import MergedDomains, get_dataset_names
from trialframe.plans.transport.folders import StudyFolders, validate_inputs
from trialframe.sources.csv import write_csv_per_group
from trialframe.sources.tables import write_table
from trialframe.sources.xpt import Deliveries

DOMAINS = ("DM", "EX", "DS")
EXPORTED_DOMAINS = ("DM", "DS")
OPTIONAL_DATASETS = ("suppex", "suppds")

# Output columns of the reduced ADSL layouts, and the input columns each requires per dataset.
LAYOUT_COLUMNS = {"minimal": adsl.MINIMAL_COLUMNS, "core": adsl.CORE_COLUMNS}
LAYOUT_REQUIRED_COLUMNS = {
    "minimal": {"dm": adsl.MINIMAL_DEMOGRAPHICS, "ex": SOURCE_COLUMNS["ex"]},
    "core": {"dm": SOURCE_COLUMNS["dm"], "ex": SOURCE_COLUMNS["ex"]},
}


@dataclass(frozen=True)
class DecodedStudies:
    """Full ADSL inputs of all studies, decoded once for validation, derivation and CSV export."""

    folders: StudyFolders
    merged: MergedDomains
    parents: DataFrame

    @classmethod
    def decode(cls, deliveries: Deliveries, scratch_dir: str) -> DecodedStudies:
        """Decode the files of all studies into ``scratch_dir``."""
        folders = StudyFolders.stage(
            deliveries, get_dataset_names(DOMAINS), f"{scratch_dir}/blocks"
        )
        merged = MergedDomains.plan(folders, DOMAINS)
        columns = dict.fromkeys(
            name for d in DOMAINS for name in SOURCE_COLUMNS[d.lower()]
        )
        parents = merged.parents(
            DOMAINS, list(columns), ["age"], whole=EXPORTED_DOMAINS
        )
        return cls(folders, merged, write_table(parents, f"{scratch_dir}/parents"))

    def failures(self) -> DataFrame:
        """The first ``problem`` of each study with bad files, bad keys or repeated subjects."""
        required_columns = SOURCE_COLUMNS | dict.fromkeys(
            OPTIONAL_DATASETS, SOURCE_COLUMNS["suppdm"]
        )
        key_error = format_string(
            "a qualifier has an unusable key in SUPP%s", "domain_code"
        )
        checks = [
            self.folders.studies.withColumn(
                "problem", validate_inputs(required_columns, OPTIONAL_DATASETS)
            ),
            self.merged.manifest.where(col("status") == "bad_key").withColumn(
                "problem", key_error
            ),
            _find_duplicate_subjects(self._domain("DM")),
        ]
        ranked = union_tables(
            check.select("folder", "problem", lit(rank).alias("rank"))
            for rank, check in enumerate(checks)
        )
        first_error = F.min(struct("rank", "problem")).problem.alias("problem")
        return ranked.dropna().groupBy("folder").agg(first_error)

    def derive_adsl(self, spec: AdslSpec, failed_studies: DataFrame) -> DataFrame:
        """Derive ADSL for valid studies, with ``folder`` first and the dm.xpt row number last."""
        dm, ex, ds = map(self._domain, DOMAINS)
        suppdm = self.merged.qualifiers.withColumnRenamed("domain_code", "rdomain")
        sources = (
            df.withColumnRenamed("row_no", INPUT_ORDER_COLUMN)
            for df in (dm, suppdm, ex, ds)
        )
        subjects = adsl.build_adsl(
            adsl.AdslSources(*sources), spec, ["folder"], [INPUT_ORDER_COLUMN]
        )
        return subjects.join(failed_studies, "folder", "left_anti")

    def export(
        self, subjects: DataFrame, spec: AdslSpec, failed_studies: DataFrame, path: str
    ) -> None:
        """Write ``adsl``, ``dm`` and ``ds`` as CSV for each valid study, using its own columns.

        DM and DS include their supplemental qualifiers. Every DS row also gets its parsed start
        date as ``EOSDT``.
        """
        manifest, parents = (
            df.where(col("domain_code").isin(*EXPORTED_DOMAINS)).join(
                failed_studies, "folder", "anti"
            )
            for df in (self.merged.manifest, self.parents)
        )
        dataset = lower("domain_code").alias("dataset")
        is_ds = col("domain_code") == "DS"
        names = col("columns.name")
        cells = col("cells")
        names = when(is_ds, array_append(names, "EOSDT")).otherwise(names)
        eosdt = parse_date("dsstdtc").cast("string")
        cells = when(is_ds, array_append(cells, eosdt)).otherwise(cells)

        headers = manifest.select(
            dataset, "folder", names.alias("names"), "n_rows"
        ).union(
            manifest.where(~is_ds).select(
                lit("adsl"), "folder", _header_array(spec.columns), "n_rows"
            )
        )
        rows = (
            self.merged.widen(parents, also=["dsstdtc"])
            .select(dataset, "folder", "row_no", cells.alias("cells"))
            .union(
                subjects.select(
                    lit("adsl"),
                    "folder",
                    INPUT_ORDER_COLUMN,
                    _to_string_array(spec.columns),
                )
            )
        )
        write_csv_per_group(headers, rows, ["dataset", "folder"], path)

    def _domain(self, domain_code: str) -> DataFrame:
        domain_df = self.parents.where(col("domain_code") == domain_code)
        return domain_df.select(
            "folder", "row_no", *SOURCE_COLUMNS[domain_code.lower()]
        )


@dataclass(frozen=True)
class BasicStudies:
    """Demographics and treatment dates of all studies, used by the minimal and core layouts."""

    rows: DataFrame
    tables: DataFrame
    """One row per ``folder`` and ``layout``, with ``n_rows`` and ``problem`` (null if valid)."""

    @classmethod
    def decode(cls, deliveries: Deliveries, scratch_dir: str) -> BasicStudies:
        """Decode dm.xpt and ex.xpt of all studies into ``scratch_dir`` and validate them."""
        folders = StudyFolders.stage(deliveries, ["dm", "ex"], f"{scratch_dir}/blocks")
        valid_studies = folders.studies.where(
            validate_inputs(LAYOUT_REQUIRED_COLUMNS["minimal"]).isNull()
        )
        dm, ex = (
            folders.read(valid_studies, d, SOURCE_COLUMNS[d], ["age"])
            for d in ("dm", "ex")
        )
        rows = adsl.build_minimal_adsl(
            dm, ex, ["row_no", "arm", "actarm"], within=["folder"]
        )
        rows = write_table(rows, f"{scratch_dir}/rows")

        duplicates = (
            _find_duplicate_subjects(rows)
            .groupBy("folder")
            .agg(F.min("problem").alias("repeat"))
        )
        errors = {
            layout: validate_inputs(required)
            for layout, required in LAYOUT_REQUIRED_COLUMNS.items()
        }
        errors["core"] = coalesce(errors["core"], "repeat")
        layouts = array(
            *[make_struct(layout=name, problem=error) for name, error in errors.items()]
        )
        studies = folders.studies.join(duplicates, "folder", "left")
        tables = studies.select("folder", "dm.n_rows", inline(layouts))
        return cls(rows, write_table(tables, f"{scratch_dir}/tables"))

    def failures(self) -> DataFrame:
        """Return the study and layout pairs that failed validation, with their ``problem``."""
        return self.tables.select("folder", "layout", "problem").dropna()

    def derive(self, spec: AdslSpec) -> DataFrame:
        """Return one row per record and valid layout. Core-only columns are null for minimal."""
        is_core = col("layout") == "core"
        return (
            self.rows.withColumn("layout", explode(lit([*LAYOUT_COLUMNS])))
            .join(self.failures(), ["folder", "layout"], "left_anti")
            .withColumns(
                {
                    n: when(is_core, c)
                    for n, c in adsl.derive_baseline_columns(spec).items()
                }
            )
            .select("folder", "layout", "row_no", *adsl.CORE_COLUMNS)
        )

    def export(self, subjects: DataFrame, path: str) -> None:
        """Write each valid study and layout pair as CSV with that layout's columns."""
        names, cells = (
            recode(
                "layout",
                {
                    layout: to_array(columns)
                    for layout, columns in LAYOUT_COLUMNS.items()
                },
            )
            for to_array in (_header_array, _to_string_array)
        )
        headers = self.tables.where(isnull("problem")).withColumn("names", names)
        rows = subjects.withColumn("cells", cells)
        write_csv_per_group(headers, rows, ["layout", "folder"], path)


def _find_duplicate_subjects(dm: DataFrame) -> DataFrame:
    error = format_string("dm.xpt repeats USUBJID %s", "usubjid")
    return find_duplicate_keys(dm, ["folder", "usubjid"]).withColumn("problem", error)


def _header_array(columns: Sequence[str]) -> Column:
    return typed_literal([name.upper() for name in columns], "array<string>")


def _to_string_array(columns: Sequence[str]) -> Column:
    return array(*[col(name).cast("string") for name in columns])
