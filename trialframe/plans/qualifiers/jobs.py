"""Entry points for the supplemental qualifier jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trialframe.functions.basics import column
from trialframe.operators.qualifiers import (
    SUBJECT_LEVEL_IDVAR,
    QualifierMergeResult,
    attach_qualifiers,
    has_record_key,
    split_qualifiers,
)
from trialframe.plans.qualifiers import audit
from trialframe.plans.qualifiers.continuations import reassemble_terms
from trialframe.plans.terminology import POPULATION_FLAGS
from trialframe.sources.csv import write_csv, write_csv_rows
from trialframe.sources.tables import (
    domain_table,
    read_domain,
    read_domains,
    write_report,
    write_table,
)
from trialframe.workspace import generate_temp_path

# Domains that have a qualifier table, mapped to their allowed record-level join keys.
RECORD_KEYS = {"DM": (), "DS": ("dsseq", "dsgrpid"), "AE": ("aeseq",)}
DEMOGRAPHICS_QUALIFIERS = tuple(sorted([*POPULATION_FLAGS, "PREVSUBJ", "RACEOTH"]))
EVENT_QUALIFIERS = MappingProxyType(
    {"AESEQ": ("AESI", "AESOURCE"), SUBJECT_LEVEL_IDVAR: ("AEREVIEW",)}
)


def merge_supp_subject(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot subject-level qualifiers into columns of the demographics table.

    Writes ``dm`` and ``dm_csv`` with a column for every qualifier in the data, and returns the
    standard ones. Above ``spark.sql.pivotMaxValues`` qualifiers, ``dm`` stores them in a map.
    """
    output_dir = output_dir or generate_temp_path(spark, "dm-merged")
    result = attach_qualifiers(
        *read_domains(spark, data_dir, "dm", "suppdm"), "DM", level="subject"
    )
    standard_qualifiers = {
        name.lower(): (SUBJECT_LEVEL_IDVAR, name) for name in DEMOGRAPHICS_QUALIFIERS
    }
    return _write_and_read_back(
        result,
        f"{output_dir}/dm",
        ["rec_no", "usubjid"],
        standard_qualifiers,
        as_csv=True,
    )


def merge_supp_record(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Attach record-level and group-level qualifiers to the disposition table.

    Writes ``ds`` with every qualifier found in the data, and returns the standard ones. Qualifiers
    with an invalid key are written to ``quarantine``, or fail the job if ``strict`` is set. Above
    ``spark.sql.pivotMaxValues`` qualifiers, ``ds`` stores them in maps and ``ds_csv`` in columns.
    """
    output_dir = output_dir or generate_temp_path(spark, "ds-merged")
    result = attach_qualifiers(
        *read_domains(spark, data_dir, "ds", "suppds"), "DS", strict=strict
    )
    _write_quarantine(result, output_dir)
    keys = ["DSSEQ", "DSGRPID"]
    first_key, second_key = sorted(keys, key=[*result.idvars, *keys].index)
    standard_qualifiers = {
        "critnum": ("DSSEQ", "CRITNUM"),
        "dsnote": ("DSSEQ", "DSNOTE"),
        "signrole": ("DSGRPID", "SIGNROLE"),
        "verified_x": (first_key, "VERIFIED"),
        "verified_y": (second_key, "VERIFIED"),
    }
    return _write_and_read_back(
        result,
        f"{output_dir}/ds",
        ["rec_no", "usubjid", "dsseq", "dsgrpid"],
        standard_qualifiers,
    )


def merge_supp_mixed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Mapping[str, Sequence[str]] | None = EVENT_QUALIFIERS,
    strict: bool = False,
) -> DataFrame:
    """Attach both record-level and subject-level qualifiers to the adverse events.

    ``names`` maps each key column to its qualifiers; ``None`` attaches all qualifiers in the data.
    Those with an invalid key are written to ``quarantine``, or fail the job if ``strict`` is set.
    """
    ae, suppae = read_domains(spark, data_dir, "ae", "suppae")
    result = attach_qualifiers(
        ae, suppae, "AE", names=names, level="both", strict=strict
    )
    _write_quarantine(result, output_dir or generate_temp_path(spark, "ae-merged"))
    qualifier_columns = [result.value(*qualifier) for qualifier in result.columns]
    return result.packed.select(
        "rec_no", "usubjid", "aeseq", "aedecod", *qualifier_columns
    )


def supp_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the qualifiers in each qualifier table with their key column and completeness counts.

    Returns one row per table, domain, key column and qualifier name. ``merge_mode`` indicates
    whether a merge of that domain would join at subject level or record level.
    """
    supp_tables = {
        domain_table(f"SUPP{code}"): read_domain(spark, data_dir, f"SUPP{code}")
        for code in RECORD_KEYS
    }
    return audit.catalogue(supp_tables)


def supp_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the qualifiers that have an invalid key or no matching parent record, with the reason.

    A merge silently ignores these rows. ``problem`` is the first match among
    'wrong_domain', 'no_name', 'unknown_idvar', 'bad_key', 'no_subject' and 'no_record'.
    """
    domains = {
        domain_table(f"SUPP{code}"): audit.QualifiedDomain(
            code, *read_domains(spark, data_dir, code, f"SUPP{code}"), keys
        )
        for code, keys in RECORD_KEYS.items()
    }
    return audit.audit_links(domains)


def supp_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subjects whose demographics qualifiers have conflicting values.

    A merge keeps the first value, so later corrections are silently dropped. Returns one row per
    subject and qualifier name, with the retained value and the last value in input order.
    """
    return audit.find_conflicts(read_domain(spark, data_dir, "suppdm"), "DM")


def supp_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domain: str = "AE",
    moved: Sequence[str] = ("aerel", "aeout"),
) -> DataFrame:
    """Unpivot the ``moved`` columns of a domain into qualifier rows, the inverse of a merge.

    Writes the domain without those columns, its qualifier table, and a ``no_key`` report of the
    rows that have no valid record key for a qualifier to reference.
    """
    output_dir = output_dir or generate_temp_path(spark, "supp-split")
    domain_name = domain.lower()
    parent_df = read_domain(spark, data_dir, domain_name)
    sequence_column = f"{domain_name}seq"
    missing_key_df = parent_df.where(~has_record_key(sequence_column))
    write_report(
        missing_key_df, f"{output_dir}/no_key", "rows have no usable record key"
    )
    write_table(parent_df.drop(*moved), f"{output_dir}/{domain_name}")
    supp_df = split_qualifiers(parent_df, domain, sequence_column, moved)
    return write_table(supp_df, f"{output_dir}/supp{domain_name}")


def ae_full_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble long verbatim adverse event terms from their numbered continuation qualifiers.

    SAS transport files limit values to 200 bytes, so longer terms arrive split. Returns one row
    per event with continuations; ``has_gap`` flags gaps in the continuation numbers.
    """
    return reassemble_terms(*read_domains(spark, data_dir, "ae", "suppae"))


def _write_and_read_back(
    result: QualifierMergeResult,
    path: str,
    parent_columns: Sequence[str],
    qualifiers: Mapping[str, tuple[str, str]],
    as_csv: bool = False,
) -> DataFrame:
    """Write the full merged table, then read back ``parent_columns`` and ``qualifiers``."""
    if len(result.columns) > int(
        result.packed.sparkSession.conf.get("spark.sql.pivotMaxValues")
    ):
        stored = replace(result, packed=write_table(result.packed, path))
        write_csv_rows(
            stored.labels, stored.packed.select(stored.cells()), f"{path}_csv"
        )
        columns = [
            stored.value(*qualifier).alias(name)
            for name, qualifier in qualifiers.items()
        ]
        return stored.packed.select(*parent_columns, *columns)

    merged_df = write_table(result.table, path)
    if as_csv:
        write_csv(merged_df, f"{path}_csv")
    labels = [
        result.labels[result.parent_columns.index(name)] for name in parent_columns
    ]
    labels += map(result.columns.get, qualifiers.values())
    columns = [column(label) if label else lit(None).cast("string") for label in labels]
    return merged_df.select(*columns).toDF(*parent_columns, *qualifiers)


def _write_quarantine(result: QualifierMergeResult, output_dir: str) -> None:
    write_report(
        result.rejected, f"{output_dir}/quarantine", "qualifiers have an unusable key"
    )
