"""Merge supplemental qualifiers (SUPP-- tables) into their parent domain, and split them out.

A qualifier is a name/value pair (``qnam``, ``qval``) for a subject. If ``idvar`` names a parent
column, the qualifier applies only to the subject's records where that column equals ``idvarval``.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lower,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from trialframe.errors import DataError
from trialframe.functions.basics import column, typed_literal
from trialframe.functions.binary import once
from trialframe.functions.codes import first_match
from trialframe.functions.numbers import try_cast_key, format_number, is_safe_integer
from trialframe.functions.text import is_non_blank, is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.columns import require_columns
from trialframe.operators.keys import MAX_ERROR_EXAMPLES, keep_first_per_key
from trialframe.operators.reshape import build_first_value_map
from trialframe.operators.skew import find_hot_keys, salted_join

log = logging.getLogger(__name__)

# The idvar value that marks a subject-level qualifier.
SUBJECT_LEVEL_IDVAR = ""
COLLISION_SUFFIXES = ("_x", "_y")

MergeLevel = Literal["auto", "subject", "both"]


@dataclass(frozen=True)
class QualifierMergeResult:
    """The result of :func:`attach_qualifiers`."""

    packed: DataFrame
    """The parent table plus one map column of qualifier values per ``idvar``."""
    parent_columns: Sequence[str]
    names: Mapping[str, Sequence[str]]
    """The qualifier names per ``idvar``, with the idvars in order of first appearance."""
    rejected: DataFrame
    """The qualifiers with an invalid join key, with the reason in ``problem``."""
    coalesce_clashes: bool = False

    @property
    def idvars(self) -> tuple[str, ...]:
        """The key columns in use."""
        return tuple(self.names)

    @cached_property
    def labels(self) -> list[str]:
        """The output names in :attr:`table` of the parent columns, followed by the qualifiers."""
        qualifier_labels = [
            qnam.lower() or "unnamed" for qnams in self.names.values() for qnam in qnams
        ]
        labels = [*self.parent_columns, *qualifier_labels]
        return labels if self.coalesce_clashes else disambiguate_names(labels)

    @cached_property
    def columns(self) -> dict[tuple[str, str], str]:
        """A mapping from each ``(idvar, qnam)`` to its column name in :attr:`table`."""
        pairs = [(idvar, qnam) for idvar, qnams in self.names.items() for qnam in qnams]
        return dict(zip(pairs, self.labels[len(self.parent_columns) :]))

    @property
    def table(self) -> DataFrame:
        """The parent table with one column appended per qualifier."""
        values = [
            *map(column, self.parent_columns),
            *(self.value(*pair) for pair in self.columns),
        ]
        cols_by_label: dict[str, list[Column]] = {}
        for label, value in zip(self.labels, values):
            cols_by_label.setdefault(label, []).append(value)
        output_cols = {
            label: (
                cols[0]
                if len(cols) == 1
                else coalesce(*[c.cast("string") for c in cols])
            )
            for label, cols in cols_by_label.items()
        }
        return self.packed.select(
            *[value.alias(label) for label, value in output_cols.items()]
        )

    def value(self, idvar: str, qnam: str) -> Column:
        """Return a qualifier as a column expression on :attr:`packed`, or null if it is absent."""
        if (idvar, qnam) not in self.columns:
            return lit(None).cast("string")
        return column(_map_column_name(idvar))[qnam].alias(self.columns[idvar, qnam])

    def cells(self) -> Column:
        """Return the values for :attr:`labels` as a string array, for any number of qualifiers."""

        def lookup_values(idvar: str) -> Column:
            qnams = typed_literal(list(self.names[idvar]), "array<string>")
            return transform(qnams, lambda qnam: column(_map_column_name(idvar))[qnam])

        parent_values = F.array(
            *[column(name).cast("string") for name in self.parent_columns]
        )
        return concat(
            parent_values,
            *[lookup_values(idvar) for idvar, qnams in self.names.items() if qnams],
        )


def normalised_idvar() -> Column:
    """Return ``idvar`` with null and blank values replaced by :data:`SUBJECT_LEVEL_IDVAR`."""
    return when(is_non_blank("idvar"), col("idvar")).otherwise(SUBJECT_LEVEL_IDVAR)


def attach_qualifiers(
    parent_df: DataFrame,
    supp_df: DataFrame,
    domain: str,
    *,
    names: Mapping[str, Sequence[str]] | None = None,
    level: MergeLevel = "auto",
    coalesce_clashes: bool = False,
    strict: bool = False,
) -> QualifierMergeResult:
    """Add one string column per ``idvar`` and qualifier name, preserving the parent's rows.

    Each cell takes the first non-null value in input order. Join keys are cast to the type of
    the parent column. Colliding column names are suffixed with ``_x`` and ``_y``.

    :param names: the qualifier names to attach per ``idvar``; defaults to all in the data.
    :param level: ``'auto'`` drops subject-level qualifiers, with a warning, if there are also
        record-level ones; ``'both'`` keeps both kinds; ``'subject'`` ignores ``idvar``.
    :param coalesce_clashes: coalesce colliding columns left to right instead of suffixing them.
    :param strict: raise :class:`DataError` on invalid keys instead of only reporting them in
        ``rejected``.
    """
    if level not in get_args(MergeLevel):
        raise ValueError(f"level must be one of {get_args(MergeLevel)}, not {level!r}")
    qualifiers_df = _filter_domain_rows(supp_df, domain, ignore_keys=level == "subject")
    key_fields = {field.name.upper(): field for field in parent_df.schema}
    rejected_df = _find_invalid_keys(qualifiers_df, key_fields)
    if strict and (examples := rejected_df.take(MAX_ERROR_EXAMPLES)):
        raise DataError(
            f"qualifiers of {domain} have unusable keys, such as {examples}"
        )

    has_explicit_names = names is not None
    hot_subjects = find_hot_keys(parent_df, ["usubjid"])
    if names is None:
        names = _collect_qualifier_names(qualifiers_df)
        if (
            level == "auto"
            and len(names) > 1
            and (dropped := names.pop(SUBJECT_LEVEL_IDVAR, None))
        ):
            log.warning(
                "%s is merged by record, so subject-level %s are dropped",
                domain,
                dropped,
            )
        names = {
            key: qnams
            for key, qnams in names.items()
            if key in (SUBJECT_LEVEL_IDVAR, *key_fields)
        }
    elif unknown_idvars := set(names) - {SUBJECT_LEVEL_IDVAR, *key_fields}:
        raise ValueError(
            f"{domain} has no key column {', '.join(sorted(unknown_idvars))}"
        )

    packed_df = parent_df
    for idvar in filter(names.get, names):
        join_keys = {"usubjid": col("usubjid")}
        idvar_df = qualifiers_df.where(col("idvar") == idvar)
        if idvar == "USUBJID":
            idvar_df = idvar_df.where(col("idvarval") == col("usubjid"))
        elif idvar != SUBJECT_LEVEL_IDVAR:
            join_keys[key_fields[idvar].name] = try_cast_key(
                "idvarval", key_fields[idvar].dataType
            )
        idvar_df = idvar_df.withColumns(
            {**join_keys, "_order": col(INPUT_ORDER_COLUMN)}
        )
        if has_explicit_names:
            idvar_df = idvar_df.where(col("qnam").isin(*names[idvar]))
        values_df = build_first_value_map(
            idvar_df, list(join_keys), "qnam", "qval", names[idvar], "_order"
        )
        values_df = values_df.withColumnRenamed("_firsts", _map_column_name(idvar))
        hot_keys = hot_subjects
        if len(join_keys) > 1:
            # Salting by subject alone would replicate all of a hot subject's values to every salt.
            hot_keys = hot_subjects and find_hot_keys(parent_df, list(join_keys))
            # Force a sort-merge join: per-record maps are too large to broadcast, even if small on disk.
            values_df = values_df.hint("merge")
        packed_df = salted_join(packed_df, values_df, list(join_keys), hot=hot_keys)
    return QualifierMergeResult(
        packed_df, parent_df.columns, names, rejected_df, coalesce_clashes
    )


def disambiguate_names(names: Sequence[str], reserved: Sequence[str] = ()) -> list[str]:
    """Suffix duplicate names with ``_x``, ``_y``, ``_3`` and so on, ignoring case as Spark does.

    Underscores are appended to ``reserved`` names and to suffixed names that still collide.
    """
    name_counts = Counter(name.lower() for name in names)
    seen_counts = Counter()
    unique_names = []
    for name in names:
        lower_name = name.lower()
        if name_counts[lower_name] > 1:
            seen_counts[lower_name] += 1
            occurrence = seen_counts[lower_name]
            name += (
                COLLISION_SUFFIXES[occurrence - 1]
                if occurrence <= len(COLLISION_SUFFIXES)
                else f"_{occurrence}"
            )
        if name_counts[lower_name] > 1 or lower_name in reserved:
            while name.lower() in name_counts or name.lower() in reserved:
                name += "_"
        unique_names.append(name)
    return unique_names


def disambiguate_name_array(names: Column, reserved: Sequence[str] = ()) -> Column:
    """Apply the logic of :func:`disambiguate_names` to an array column of names."""
    reserved_names = typed_literal(list(reserved), "array<string>")

    def count_occurrences(array: Column, name: Column) -> Column:
        return size(array) - size(array_remove(array, name))

    def avoid_collision(name: Column, used_name: Column) -> Column:
        return when(lower(name) == used_name, concat(name, lit("_"))).otherwise(name)

    def resolve_collisions(names: Column, lower_names: Column) -> Column:
        # A name sorts before all of its suffixed forms, so one pass over the sorted array is enough.
        used_names = sort_array(concat(lower_names, reserved_names))

        def make_unique(name: Column, i: Column) -> Column:
            occurrence = count_occurrences(
                F.slice(lower_names, 1, i + 1), lower_names[i]
            )
            letter_suffix = try_element_at(lit(list(COLLISION_SUFFIXES)), occurrence)
            suffix = coalesce(letter_suffix, format_string("_%d", occurrence))
            candidate = when(
                count_occurrences(lower_names, lower_names[i]) > 1, concat(name, suffix)
            )
            candidate = candidate.when(
                array_contains(reserved_names, lower_names[i]), name
            )
            return when(candidate.isNull(), name).otherwise(
                aggregate(used_names, candidate, avoid_collision)
            )

        has_collision = size(array_distinct(used_names)) < size(used_names)
        return when(has_collision, transform(names, make_unique)).otherwise(names)

    def disambiguate(names: Column) -> Column:
        return once(
            transform(names, lambda name: lower(name)),
            lambda lowered: resolve_collisions(names, lowered),
        )

    return once(names, disambiguate)


def has_record_key(sequence_column: str) -> Column:
    """Return whether a row has a valid key: a subject and a non-negative integer sequence number."""
    seq_no = col(sequence_column)
    return (
        is_non_empty("usubjid") & is_safe_integer(seq_no) & (seq_no >= 0)
    ).eqNullSafe(True)


def split_qualifiers(
    parent_df: DataFrame,
    domain: str,
    sequence_column: str,
    qualifier_cols: Sequence[str],
) -> DataFrame:
    """Unpivot ``qualifier_cols`` into qualifier rows; the inverse of :func:`attach_qualifiers`.

    Rows are deduplicated by key, keeping the first. Null and empty values produce no row.
    """
    string_cols = [
        column(name).cast("string").alias(name.upper()) for name in qualifier_cols
    ]
    valid_df = parent_df.where(has_record_key(sequence_column)).select(
        INPUT_ORDER_COLUMN, "studyid", "usubjid", sequence_column, *string_cols
    )
    return (
        keep_first_per_key(valid_df, ["usubjid", sequence_column])
        .unpivot(
            [INPUT_ORDER_COLUMN, "studyid", "usubjid", sequence_column],
            None,
            "qnam",
            "qval",
        )
        .where(is_non_empty("qval"))
        .select(
            "studyid",
            lit(domain.upper()).alias("rdomain"),
            "usubjid",
            lit(sequence_column.upper()).alias("idvar"),
            format_number(sequence_column).alias("idvarval"),
            "qnam",
            "qval",
        )
    )


def _filter_domain_rows(
    supp_df: DataFrame, domain: str, ignore_keys: bool
) -> DataFrame:
    require_columns(
        supp_df,
        [INPUT_ORDER_COLUMN, "rdomain", "usubjid", "qnam", "qval"],
        f"SUPP{domain}",
    )
    defaults = {name: lit(None).cast("string") for name in ("idvar", "idvarval")}
    supp_df = supp_df.withColumns(
        {k: v for k, v in defaults.items() if k not in supp_df.columns}
    )
    idvar = lit(SUBJECT_LEVEL_IDVAR) if ignore_keys else normalised_idvar()
    return supp_df.where(col("rdomain") == domain.upper()).withColumn("idvar", idvar)


def _find_invalid_keys(qualifiers_df: DataFrame, key_fields: Mapping) -> DataFrame:
    idvar = col("idvar")
    key_checks = [
        (
            idvar == name,
            when(try_cast_key("idvarval", field.dataType).isNull(), "bad_key"),
        )
        for name, field in key_fields.items()
    ]
    return (
        qualifiers_df.where(idvar != SUBJECT_LEVEL_IDVAR)
        .withColumn("problem", first_match(key_checks, "unknown_idvar"))
        .where(col("problem").isNotNull())
    )


def _collect_qualifier_names(qualifiers_df: DataFrame) -> dict[str, list[str]]:
    """Return the sorted names with a non-null value, per ``idvar`` in order of first appearance.

    The names define the schema of the merged table, so they must be collected to the driver.
    """
    populated_qnam = when(col("qval").isNotNull(), col("qnam")).alias("qnam")
    first_seen_df = qualifiers_df.groupBy("idvar", populated_qnam).agg(
        F.min(INPUT_ORDER_COLUMN).alias("first")
    )
    rows = sorted(first_seen_df.collect(), key=lambda row: row.first)
    names = {row.idvar: [] for row in rows}
    for row in rows:
        if row.qnam is not None:
            names[row.idvar].append(row.qnam)
    return {idvar: sorted(qnams) for idvar, qnams in names.items()}


def _map_column_name(idvar: str) -> str:
    return f"_qualifiers_{idvar.lower()}"
