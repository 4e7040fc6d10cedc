"""Merging of supplemental qualifiers into the domains of many studies at once.

Every study has its own variables and qualifiers, so the tables cannot share a Spark schema.
Instead, each table's column list is stored in a manifest, and each record is a string array,
``cells``. :func:`unpack_records` converts one table's records into a typed DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    zip_with,
)

from trialframe.functions.basics import make_struct
from trialframe.functions.codes import first_match
from trialframe.functions.numbers import parse_number
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.qualifiers import (
    SUBJECT_LEVEL_IDVAR,
    normalised_idvar,
    disambiguate_names,
    disambiguate_name_array,
)
from trialframe.operators.reshape import union_tables
from trialframe.operators.skew import HotKeys, find_hot_keys, hot_key_rows, salted_join
from trialframe.plans.transport.folders import StudyFolders, file_name
from trialframe.sources.xpt import TransportFiles, cells
from trialframe.sources.xpt.reader import STATUS_OK
from trialframe.workspace import checkpoint

TABLE_KEYS = ("folder", "domain_code")
LOADED = "loaded"
RESERVED_NAMES = (INPUT_ORDER_COLUMN,)

_JOIN_KEYS = (*TABLE_KEYS, "usubjid", "idvar", "key")


def get_dataset_names(domains: Sequence[str]) -> list[str]:
    """Return the datasets needed to load ``domains``: each domain and its SUPP dataset."""
    return [
        f"{prefix}{domain.lower()}" for domain in domains for prefix in ("", "supp")
    ]


@dataclass(frozen=True)
class MergedDomains:
    """The requested domains of every study, with their qualifiers merged in as columns."""

    files: TransportFiles
    manifest: DataFrame
    """Per ``folder`` and ``domain_code``: the ``status`` ('loaded', 'missing', 'unreadable' or
    'bad_key') and, if loaded, ``n_rows``, ``n_added`` and the table's ``columns``."""
    qualifiers: DataFrame
    """The first ``qval`` and its ``row_no`` per table, subject, ``idvar``, key and ``qnam``."""

    @classmethod
    def plan(cls, folders: StudyFolders, domains: Sequence[str]) -> MergedDomains:
        """Read the qualifier files and determine each table's status and columns."""
        file_pairs = [
            make_struct(
                domain_code=name.upper(), parent=col(name), supp=col(f"supp{name}")
            )
            for name in map(str.lower, domains)
        ]
        tables = folders.studies.select("folder", inline(array(*file_pairs)))
        supp_files = folders.files.only(
            *[file_name(f"supp{domain}") for domain in domains]
        )
        qualifiers = checkpoint(_read_qualifiers(supp_files, tables))
        return cls(
            folders.files, checkpoint(_build_manifest(tables, qualifiers)), qualifiers
        )

    def parents(
        self,
        domains: Sequence[str],
        names: Sequence[str] = ("usubjid",),
        numbers: Sequence[str] = (),
        whole: Sequence[str] | None = None,
    ) -> DataFrame:
        """Decode the loaded tables of ``domains``, with the variables in ``names`` as columns.

        Records of the domains in ``whole`` (default: all) also include the ``cells`` and
        ``links`` required by :meth:`widen`.
        """

        def make_link(key_spec: Column) -> Column:
            key = when(key_spec.idvar == SUBJECT_LEVEL_IDVAR, "").otherwise(
                cells.cell_as_text(key_spec.place)
            )
            return make_struct(idvar=key_spec.idvar, qnams=key_spec.qnams, key=key)

        domain_code = col("domain_code")
        loaded_tables = self.manifest.where(
            (col("status") == LOADED) & domain_code.isin(*domains)
        )
        derived_cols = {
            "cells": cells.all_cells(),
            "links": transform("keys", make_link),
        }
        return self.files.only(*map(file_name, domains)).records(
            loaded_tables.select(
                *TABLE_KEYS, "keys", size("keys").alias("n_keys"), "parent.*"
            ),
            names,
            numbers,
            keep=[*TABLE_KEYS, "n_rows", "n_keys"],
            convert=True,
            derived={
                n: when(domain_code.isin(*(whole or domains)), c)
                for n, c in derived_cols.items()
            },
            using=["keys", "places"],
        )

    def widen(self, parents: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Append qualifier values to each record's ``cells``; ``n_filled`` counts the non-null ones.

        Only tables with qualifiers are shuffled, and only those with multiple join keys need a
        second shuffle.
        """
        qualifier_values = (
            self.qualifiers.dropna(subset=["key", "qnam", "qval"])
            .groupBy(*_JOIN_KEYS)
            .agg(map_from_entries(collect_list(struct("qnam", "qval"))).alias("values"))
        )
        record_cols = [*TABLE_KEYS, "row_no", *also]
        n_keys = col("n_keys")
        exploded = parents.select("*", posexplode("links").alias("key_no", "by"))
        exploded = exploded.select("*", "by.*")
        threshold = hot_key_rows(parents)
        hot_keys = HotKeys(_JOIN_KEYS, {})
        if self.files.most_rows > threshold:
            hot_keys = find_hot_keys(
                exploded.where(col("n_rows") > threshold), _JOIN_KEYS
            )

        def join_qualifiers(df: DataFrame) -> DataFrame:
            parent_cells = when(col("key_no") == 0, col("cells")).otherwise(array())
            qualifier_cells = transform(
                "qnams", lambda qnam: try_element_at("values", qnam)
            )
            df = df.withColumn("cells", parent_cells)
            joined = salted_join(
                df, qualifier_values, _JOIN_KEYS, hot=hot_keys, spread_by=["row_no"]
            )
            return joined.select(
                *record_cols,
                "key_no",
                concat("cells", qualifier_cells).alias("cells"),
                coalesce(array_size(map_keys("values")), lit(0)).alias("n_filled"),
            )

        sorted_by_key_no = sort_array(collect_list(struct("key_no", "cells")))
        return union_tables(
            [
                parents.where(n_keys == 0).select(
                    *record_cols, "cells", lit(0).alias("n_filled")
                ),
                join_qualifiers(exploded.where(n_keys == 1)).drop("key_no"),
                join_qualifiers(exploded.where(n_keys > 1))
                .groupBy(*record_cols)
                .agg(
                    flatten(sorted_by_key_no.cells).alias("cells"),
                    F.sum("n_filled").alias("n_filled"),
                ),
            ]
        )


def unpack_records(records: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Convert one table's packed records into ``rec_no`` and typed, lower-case columns."""
    names = disambiguate_names([c["name"].lower() for c in columns], RESERVED_NAMES)
    types = ["string" if c.is_text else "double" for c in columns]
    values = [col("cells")[i].cast(data_type) for i, data_type in enumerate(types)]
    return records.select("row_no", *values).toDF(INPUT_ORDER_COLUMN, *names)


def _read_qualifiers(files: TransportFiles, tables: DataFrame) -> DataFrame:
    """Read and deduplicate qualifiers, normalising each join key to the parent cell's format.

    The key is null if it cannot be used for the join.
    """
    parent_locations = col("parent.places")
    key_types = transform_values(
        parent_locations, lambda _, location: location.is_text
    ).alias("key_is_text")
    is_text = try_element_at("key_is_text", col("idvar"))
    key = first_match(
        [
            (col("idvar") == SUBJECT_LEVEL_IDVAR, ""),
            (is_text, col("idvarval")),
            (~is_text, cells.number_as_text(parse_number("idvarval"))),
        ]
    )
    return (
        files.records(
            tables.where(parent_locations.isNotNull()).select(
                *TABLE_KEYS, key_types, "supp.*"
            ),
            ["rdomain", "usubjid", "idvar", "idvarval", "qnam", "qval"],
            keep=[*TABLE_KEYS, "key_is_text"],
            convert=True,
        )
        .where(col("rdomain") == col("domain_code"))
        .withColumn("idvar", normalised_idvar())
        .withColumn("key", key)
        .groupBy(*_JOIN_KEYS, "qnam")
        .agg(F.min("row_no").alias("row_no"), min_by("qval", "row_no").alias("qval"))
    )


def _summarise_key_usage(qualifiers: DataFrame) -> DataFrame:
    """Return each table's ``bad_key`` flag and ``idvars``, in input order, with their ``qnams``.

    The collected arrays grow with the number of added columns, not with the row count.
    """
    has_valid_key = isnotnull("key")
    column_name = when(has_valid_key & isnotnull("qval"), col("qnam"))
    return (
        qualifiers.groupBy(
            *TABLE_KEYS, when(has_valid_key, col("idvar")).alias("idvar")
        )
        .agg(
            F.min("row_no").alias("first_row"),
            sort_array(collect_set(column_name)).alias("qnams"),
        )
        .groupBy(*TABLE_KEYS)
        .agg(
            sort_array(collect_list(struct("first_row", "idvar", "qnams"))).alias(
                "idvars"
            ),
            bool_or(isnull("idvar")).alias("bad_key"),
        )
    )


def _build_manifest(tables: DataFrame, qualifiers: DataFrame) -> DataFrame:
    parent = col("parent")
    idvars = coalesce("idvars", array())
    status = first_match(
        [
            (parent.isNull(), "missing"),
            (
                (parent.status != STATUS_OK) | (col("supp.status") != STATUS_OK),
                "unreadable",
            ),
            (col("bad_key"), "bad_key"),
        ],
        LOADED,
    )
    # Subject-level qualifiers are merged only if the table has no record-level qualifiers.
    active_idvars = F.filter(
        idvars, lambda x: (x.idvar != SUBJECT_LEVEL_IDVAR) | (size(idvars) == 1)
    )
    key_specs = transform(
        active_idvars,
        lambda x: x.withField("place", cells.place_of(x.idvar, parent.places)),
    )
    added_names = flatten(col("keys").qnams)
    metadata_cols = {
        "n_rows": parent.n_rows,
        "n_added": size(added_names),
        "columns": _build_column_list(parent.variables, added_names),
    }
    return (
        tables.join(_summarise_key_usage(qualifiers), list(TABLE_KEYS), "left")
        .select(*TABLE_KEYS, "parent", status.alias("status"), key_specs.alias("keys"))
        .withColumns(
            {n: when(col("status") == LOADED, c) for n, c in metadata_cols.items()}
        )
    )


def _build_column_list(variables: Column, added_names: Column) -> Column:
    """Return ``name`` and ``is_text`` for the parent's columns, followed by the added columns."""

    def make_column_spec(name: Column, variable: Column) -> Column:
        return make_struct(name=name, is_text=coalesce(variable.is_text, lit(True)))

    names = disambiguate_name_array(
        concat(variables["name"], added_names), RESERVED_NAMES
    )
    return zip_with(names, variables, make_column_spec)
