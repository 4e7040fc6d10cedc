"""Validation of each study's latest files against the SDTM standard.

Headers are checked once per file. Records are decoded once, validated value by value, and reduced
to the key columns needed by the cross-record rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    inline,
    lit,
    lower,
    map_keys,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from trialframe.functions.basics import typed_literal, make_struct
from trialframe.functions.codes import first_match, recode
from trialframe.functions.dates import is_iso_8601, parse_date
from trialframe.functions.numbers import parse_number
from trialframe.functions.text import is_non_blank
from trialframe.operators.reshape import union_tables
from trialframe.plans.transport.standard import (
    DATASET_VARIABLES,
    DOMAIN_VARIABLES,
    Variable,
)
from trialframe.sources.xpt import Deliveries, TransportFiles, cells, layout
from trialframe.sources.xpt.reader import STATUS_OK, get_latest_files
from trialframe.workspace import checkpoint

ERROR_RULES = {
    "dataset_missing": "the domain was not delivered",
    "file_unsound": "not a complete one-member version 5 file with UTF-8 text",
    "required_variable_absent": "the file lacks a required variable",
    "wrong_type": "text is stored as a number, or a number as text",
    "text_too_wide": f"the variable is wider than {layout.MAX_TEXT_BYTES} bytes",
    "required_value_missing": "a required variable has no value",
    "term_not_controlled": "the value is not one of the controlled terms",
    "date_not_iso8601": "the text is no whole or partial ISO 8601 date",
    "number_negative": "an age, dose or sequence number is below zero",
    "ends_before_start": "the end date precedes the start date",
    "key_repeated": "several records have the same key",
    "subject_not_in_dm": "demographics has no such subject in this study",
    "parent_record_missing": "the qualifier points to no record of its domain",
}
WARNING_RULES = {
    "member_misnamed": "the data set in the file is not named like the file",
    "expected_variable_absent": "the file lacks an expected variable",
    "label_missing": "the variable has no label",
}

_FILE_KEYS = ("folder", "dataset")
_SUBJECT_KEYS = (*_FILE_KEYS, "usubjid")
# The variables that identify a record; ``--`` is a placeholder for the domain code.
_KEY_VARIABLES = {
    "usubjid": "USUBJID",
    "seq": "--SEQ",
    "idvar": "IDVAR",
    "idvarval": "IDVARVAL",
    "qnam": "QNAM",
}
_VARIABLE_SCHEMA = (
    "struct<name string, core string, is_text boolean, terms array<string>>"
)
_DATE_VARIABLES = {"start": "--STDTC", "end": "--ENDTC"}


def check_conformance(deliveries: Deliveries, staging_path: str) -> DataFrame:
    """Return one row per study, dataset, rule and variable that has findings.

    Files are staged in ``staging_path``. ``n_records`` and ``first_row_no`` are null for
    file-level findings, and ``example`` is the value from the first offending record.
    """
    staged_files = TransportFiles.stage(
        deliveries.data_sets(), path=staging_path, current_only=True
    )
    files = checkpoint(
        _list_expected_files(
            get_latest_files(staged_files.catalogue), deliveries.folders
        )
    )
    # Process qualifiers first, because they determine the join keys to extract from their parents.
    is_supp = col("dataset").startswith("SUPP")
    qualifiers = checkpoint(_check_values(staged_files, files.where(is_supp), array()))
    parent_files = files.where(~is_supp).join(
        _collect_idvars(qualifiers, files), list(_FILE_KEYS), "left"
    )
    records = qualifiers.union(
        checkpoint(_check_values(staged_files, parent_files, col("idvars")))
    )
    findings = [
        _check_headers(files),
        records.select(
            *_FILE_KEYS, "row_no", lit(1).alias("n_records"), inline("findings")
        ),
        _check_duplicate_keys(records),
        _check_unknown_subjects(records),
        _check_orphan_qualifiers(records),
    ]
    severity = when(col("rule_name").isin(*WARNING_RULES), "warning").otherwise("error")
    return (
        union_tables(findings)
        .groupBy(*_FILE_KEYS, "variable_name", "rule_name")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("row_no").alias("first_row_no"),
            F.min(struct("row_no", "example")).example.alias("example"),
        )
        .withColumns(
            {
                "severity": severity,
                "message": recode("rule_name", ERROR_RULES | WARNING_RULES),
            }
        )
    )


def _list_expected_files(latest_files: DataFrame, folders: DataFrame) -> DataFrame:
    """Return one row per study and delivered or required dataset, with its standard variables."""
    dataset = col("dataset")
    delivered = latest_files.withColumn(
        "dataset", upper(regexp_replace(dataset, r"\.xpt\z", ""))
    )
    required = explode(lit([domain.upper() for domain in DOMAIN_VARIABLES]))
    files = delivered.join(
        folders.distinct().withColumn("dataset", required), list(_FILE_KEYS), "full"
    )

    valid_files = delivered.where(col("status") == STATUS_OK).select(
        "folder", dataset.alias("other")
    )
    related_datasets = {
        "has_dm": lit("DM"),
        "has_parent": regexp_extract(dataset, "^SUPP(.+)", 1),
    }
    for flag, related_dataset in related_datasets.items():
        flagged_files = valid_files.withColumn(flag, lit(True))
        files = files.withColumn("other", related_dataset).join(
            flagged_files, ["folder", "other"], "left"
        )
    standards = {
        name.upper(): [*map(_fields, variables)]
        for name, variables in DATASET_VARIABLES.items()
    }
    standard = typed_literal(standards, f"map<string,array<{_VARIABLE_SCHEMA}>>")[
        dataset
    ]
    return files.drop("other").withColumn("standard", coalesce(standard, array()))


def _collect_idvars(qualifiers: DataFrame, files: DataFrame) -> DataFrame:
    """Collect, as ``idvars``, each parent file's variables that its qualifiers use as join keys."""
    referenced = qualifiers.select(
        "folder", substr("dataset", lit(5)).alias("dataset"), "idvar"
    )
    available = files.select(*_FILE_KEYS, explode(map_keys("places")).alias("idvar"))
    matched = available.join(referenced.distinct(), referenced.columns, "left_semi")
    return matched.groupBy(*_FILE_KEYS).agg(collect_set("idvar").alias("idvars"))


def _check_headers(files: DataFrame) -> DataFrame:
    dataset = col("dataset")
    status = col("status")
    member = col("member_name")

    def check_against_standard(wanted: Column) -> Column:
        name = wanted["name"]
        actual = cells.place_of(wanted["name"])
        is_missing = (status == STATUS_OK) & actual.isNull()
        return _collect_findings(
            (
                is_missing & (wanted.core == "required"),
                _make_finding("required_variable_absent", name),
            ),
            (
                is_missing & (wanted.core == "expected"),
                _make_finding("expected_variable_absent", name),
            ),
            (actual.is_text != wanted.is_text, _make_finding("wrong_type", name)),
        )

    def check_width_and_label(actual: Column) -> Column:
        name, width = actual["name"], actual.length
        return _collect_findings(
            (
                width > layout.MAX_TEXT_BYTES,
                _make_finding("text_too_wide", name, width),
            ),
            (actual.label == "", _make_finding("label_missing", name)),
        )

    file_findings = _collect_findings(
        (
            lower(dataset).isin(*DOMAIN_VARIABLES) & status.isNull(),
            _make_finding("dataset_missing"),
        ),
        (status != STATUS_OK, _make_finding("file_unsound", example=status)),
        (member != dataset, _make_finding("member_misnamed", example=member)),
    )
    variable_findings = concat(
        transform("standard", check_against_standard),
        transform(coalesce("variables", array()), check_width_and_label),
    )
    return files.select(
        *_FILE_KEYS, inline(concat(file_findings, flatten(variable_findings)))
    )


def _check_values(
    staged_files: TransportFiles, files: DataFrame, idvars: Column
) -> DataFrame:
    """Return each record's keys, its ``idvars`` values as ``targets``, and its ``findings`` from
    the single-record rules."""

    def make_date_spec(name: Column) -> Column:
        return typed_literal(
            _fields(Variable("", "permissible")), _VARIABLE_SCHEMA
        ).withField("name", name)

    def make_join_target(key_spec: Column) -> Column:
        return make_struct(
            idvar=key_spec.idvar,
            is_text=key_spec.place.is_text,
            key=cells.cell_as_text(key_spec.place),
        )

    nonstandard_names = array_except(map_keys("places"), col("standard.name"))
    date_specs = transform(
        F.filter(nonstandard_names, lambda name: name.endswith("DTC")), make_date_spec
    )
    variable_specs = concat("standard", date_specs)
    located_specs = transform(
        variable_specs, lambda v: v.withField("place", cells.place_of(v["name"]))
    )
    present_specs = F.filter(located_specs, lambda v: v.place.isNotNull()).alias(
        "present"
    )
    key_specs = transform(
        idvars.cast("array<string>"),
        lambda name: make_struct(idvar=name, place=cells.place_of(name)),
    )
    locations = [
        cells.place_of(_resolve_variable_name(name)).alias(role)
        for role, name in (_KEY_VARIABLES | _DATE_VARIABLES).items()
    ]
    file_cols = [*_FILE_KEYS, "has_dm", "has_parent"]

    values_by_role = {
        role: cells.cell_as_text(col(role)) for role in _KEY_VARIABLES | _DATE_VARIABLES
    }
    values = transform("present", lambda v: cells.cell_as_text(v.place))
    validation_results = zip_with("present", values, _validate_value)
    start = values_by_role["start"]
    end = values_by_role["end"]
    date_order_finding = _make_finding(
        "ends_before_start", _resolve_variable_name(_DATE_VARIABLES["end"]), end
    )
    findings = concat(
        F.filter(validation_results, lambda finding: finding.rule_name.isNotNull()),
        _collect_findings((parse_date(end) < parse_date(start), date_order_finding)),
    )
    key_cols = [values_by_role[role].alias(role) for role in _KEY_VARIABLES]
    return staged_files.raw_records(
        files, [*file_cols, present_specs, *locations, key_specs.alias("ways")]
    ).select(
        *file_cols,
        "row_no",
        *key_cols,
        transform("ways", make_join_target).alias("targets"),
        findings.alias("findings"),
    )


def _validate_value(wanted: Column, value: Column) -> Column:
    """Return a finding for the first rule violated; its rule is null if the value is valid."""
    is_uncontrolled = (size(wanted.terms) > 0) & ~array_contains(wanted.terms, value)
    is_invalid_date = wanted["name"].endswith("DTC") & ~is_iso_8601(value)
    rule = first_match(
        [
            (
                ~is_non_blank(value),
                when(wanted.core == "required", "required_value_missing"),
            ),
            (is_uncontrolled, "term_not_controlled"),
            (is_invalid_date, "date_not_iso8601"),
            (~wanted.is_text & value.startswith("-"), "number_negative"),
        ]
    )
    return _make_finding(rule, wanted["name"], value)


def _check_duplicate_keys(records: DataFrame) -> DataFrame:
    has_key = (col("dataset") == "DM") | is_non_blank("seq") | col("qnam").isNotNull()
    key_counts = _count_records(
        records.where(is_non_blank("usubjid") & has_key), [*_FILE_KEYS, *_KEY_VARIABLES]
    )
    finding = _make_finding("key_repeated", example=concat_ws(" / ", *_KEY_VARIABLES))
    return _to_report_rows(key_counts.where(col("n_records") > 1), finding)


def _check_unknown_subjects(records: DataFrame) -> DataFrame:
    is_dm = col("dataset") == "DM"
    enrolled = records.where(is_dm).select("folder", "usubjid").distinct()
    referenced = _count_records(
        records.where(~is_dm & col("has_dm") & is_non_blank("usubjid")), _SUBJECT_KEYS
    )
    unmatched = referenced.join(enrolled, ["folder", "usubjid"], "left_anti")
    return _to_report_rows(
        unmatched, _make_finding("subject_not_in_dm", "USUBJID", col("usubjid"))
    )


def _check_orphan_qualifiers(records: DataFrame) -> DataFrame:
    """Report qualifiers that match no parent record.

    Any parent variable can be the join key, and values are compared using that variable's type.
    """
    join_keys = [*_SUBJECT_KEYS, "idvar", "key"]
    targets = records.select(*_SUBJECT_KEYS, inline("targets"))
    targets = targets.withColumn("dataset", concat(lit("SUPP"), "dataset"))
    keyed_qualifiers = records.where(col("has_parent") & is_non_blank("idvar"))
    orphans = _count_records(keyed_qualifiers, [*_SUBJECT_KEYS, "idvar", "idvarval"])
    normalised_keys = {
        True: col("idvarval"),
        False: cells.number_as_text(parse_number("idvarval")),
    }
    for is_text, key in normalised_keys.items():
        parent_keys = (
            targets.where(col("is_text") == is_text).select(*join_keys).distinct()
        )
        orphans = orphans.withColumn("key", key).join(
            parent_keys, join_keys, "left_anti"
        )
    example = concat_ws(" / ", "usubjid", "idvar", "idvarval")
    return _to_report_rows(
        orphans, _make_finding("parent_record_missing", "IDVARVAL", example)
    )


def _fields(variable: Variable) -> dict:
    return asdict(variable) | {"name": variable.name.upper()}


def _resolve_variable_name(pattern: str) -> Column:
    return replace(lit(pattern), lit("--"), col("dataset"))


def _make_finding(
    rule: Column | str, name: Column | str = "", example: Column | None = None
) -> Column:
    return make_struct(
        rule_name=rule, variable_name=name, example=lit(example).cast("string")
    )


def _collect_findings(*checks: tuple[Column, Column]) -> Column:
    return array_compact(
        array(*[when(is_violated, finding) for is_violated, finding in checks])
    )


def _count_records(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    first_row = F.min("row_no").alias("row_no")
    return records.groupBy(*group_cols).agg(first_row, count("*").alias("n_records"))


def _to_report_rows(counts: DataFrame, finding: Column) -> DataFrame:
    return counts.select(*_FILE_KEYS, "row_no", "n_records", inline(array(finding)))
