"""Validate transport files and decode each valid file using the schema in its header."""

from __future__ import annotations

import codecs
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_and,
    bool_or,
    broadcast,
    col,
    explode,
    explode_outer,
    expr,
    forall,
    get,
    inline,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from trialframe.errors import DataError, MissingInputError
from trialframe.functions.basics import column, make_struct
from trialframe.functions.binary import decode_code_page, equal_pieces, is_utf8, once
from trialframe.functions.codes import first_match
from trialframe.operators.keys import MAX_ERROR_EXAMPLES, keep_last_per_key
from trialframe.operators.qualifiers import disambiguate_names
from trialframe.operators.skew import repartition_by_keys
from trialframe.sources.xpt import cells, layout
from trialframe.sources.xpt.deliveries import FILE_COLUMNS, Deliveries
from trialframe.workspace import checkpoint, generate_temp_path

log = logging.getLogger(__name__)

STATUS_OK = "ok"
MAX_VARIABLES = 9_999

# Headers are broadcast up to these file and variable counts (a few tens of megabytes).
BROADCAST_FILES_SETTING = "spark.trialframe.broadcastFiles"
DEFAULT_BROADCAST_FILES = 20_000
_MAX_BROADCAST_VARIABLES = 500_000

# Small row groups keep a vectorised batch of blocks at a few dozen megabytes.
_STAGING_OPTIONS = {
    "parquet.block.row.count.limit": 512,
    "parquet.page.size.row.check.min": 4,
    "parquet.enable.dictionary#data": False,
}


def inspect_files(deliveries: Deliveries) -> DataFrame:
    """Build a catalogue of the files in a single pass, without staging them.

    Each row has the file's ``dataset`` (its lower-case name) and ``status``. If the status is 'ok',
    ``member_name``, ``variables``, their ``places`` and ``n_rows`` are populated. Otherwise the
    status is the first match among 'not_v5', 'several_members', 'broken' and 'bad_text'.
    """
    return _build_catalogue(_validate_blocks(deliveries.blocks(), utf8=True))


def get_latest_files(catalogue: DataFrame) -> DataFrame:
    """Return the latest delivery for each folder and dataset, whether or not it is valid."""
    return keep_last_per_key(catalogue, ["folder", "dataset"], ["file_id"])


@dataclass(frozen=True)
class TransportFiles:
    """Checked files whose blocks are staged in shared storage for repeated decoding.

    The decoding methods take ``files``, any subset of the catalogue, and skip invalid files.
    Columns added to ``files`` can be passed through to the records with ``keep``.

    The data is shuffled once, to distribute large files across the cluster. With few files, the
    shuffle precedes validation and headers are broadcast. With many, it occurs in the header join.
    """

    blocks: DataFrame
    has_few_headers: bool = False
    most_rows: float = math.inf
    """Upper bound on the number of records in any one file."""

    @classmethod
    def stage(
        cls,
        deliveries: Deliveries,
        file_names: Sequence[str] | None = None,
        utf8: bool = True,
        path: str | None = None,
        current_only: bool = False,
    ) -> TransportFiles:
        """Read, validate and stage the files in one pass, optionally filtered by ``file_names``.

        Blocks are written to ``path``, which must not exist. If ``utf8`` is false, text encoding is
        not validated. With ``current_only``, files superseded by a later delivery may be skipped.
        """
        spark = deliveries.files.sparkSession
        selected = deliveries if file_names is None else deliveries.named(file_names)
        limit = int(
            spark.conf.get(BROADCAST_FILES_SETTING, str(DEFAULT_BROADCAST_FILES))
        )
        listing = selected.files.select("file_id", "folder", lower("file_name")).take(
            limit + 1
        )
        has_few_files = len(listing) <= limit
        if (
            has_few_files
            and current_only
            and (superseded_ids := _find_superseded_file_ids(listing))
        ):
            selected = selected.where(
                expr(f"file_id NOT IN ({', '.join(map(str, superseded_ids))})")
            )

        path = path or generate_temp_path(spark, "xpt-blocks")
        validated_blocks = _validate_blocks(
            selected.blocks(shuffle=has_few_files), utf8
        )
        writer = validated_blocks.write.options(**_STAGING_OPTIONS)
        writer.parquet(path, partitionBy=None if file_names is None else "dataset")
        blocks = spark.read.schema(validated_blocks.schema).parquet(path)
        if not has_few_files:
            return cls(blocks)
        member = col("file.header.member")
        sizes = blocks.where(member.isNotNull()).select(
            size(member.variables), member.n_rows
        )
        variable_counts, row_counts = zip((0, 0), *sizes.collect())
        return cls(
            blocks, sum(variable_counts) <= _MAX_BROADCAST_VARIABLES, max(row_counts)
        )

    def inspect(self) -> DataFrame:
        """Return the file catalogue described in :func:`inspect_files`."""
        return _build_catalogue(self.blocks)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The file catalogue, checkpointed for reuse."""
        return checkpoint(self.inspect())

    def only(self, *datasets: str) -> TransportFiles:
        """Filter to the given lower-case file names, so that other blocks are not scanned."""
        return replace(self, blocks=self.blocks.where(col("dataset").isin(*datasets)))

    def raw_records(self, files: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
        """Return one row per record with ``keep``, a 1-based ``row_no`` and the ``record`` bytes."""
        keep_columns = files.select(*keep).columns
        files_df = files.where(col("n_rows") > 0).withColumn("_file", col("file_id"))
        blocks = self.blocks.select(
            col("file_id").alias("_file"),
            col("block_no").alias("_block"),
            "data",
            "row_width",
            "rows_before",
            "n_block_rows",
        )
        if self.has_few_headers:
            joined = blocks.join(broadcast(files_df.select(*keep, "_file")), "_file")
        else:
            # Both sides are far larger than Spark estimates, so force a sort-merge join.
            block_no = explode(sequence(lit(0), "last_block")).alias("_block")
            files_df = files_df.select(*keep, "_file", block_no).hint("merge")
            joined = repartition_by_keys(blocks, "_file", "_block").join(
                files_df, ["_file", "_block"]
            )
        records = posexplode(_split_block_into_records()).alias("_i", "record")
        exploded = joined.select(*keep_columns, "rows_before", records)
        return exploded.select(
            *keep_columns,
            (col("rows_before") + col("_i") + 1).alias("row_no"),
            "record",
        )

    def records(
        self,
        files: DataFrame,
        variable_names: Sequence[str],
        numbers: Sequence[str] = (),
        keep: Sequence[str] = ("folder",),
        convert: bool = False,
        derived: Mapping[str, Column] | None = None,
        using: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per record with ``variable_names`` as columns, resolved by name per file.

        Variables in ``numbers`` are read as doubles and the rest as strings. A missing variable is
        null, as is one stored with the other type unless ``convert`` is set. ``derived`` adds
        columns computed from ``record`` and from the ``files`` columns listed in ``using``.
        """
        derived = derived or {}
        decoders = {
            "_texts": cells.cell_as_text if convert else cells.text_cell,
            "_numbers": cells.cell_as_number if convert else cells.number_cell,
        }
        names_by_kind = {kind: [] for kind in decoders}
        value_columns = []
        for name in variable_names:
            kind = "_numbers" if name in numbers else "_texts"
            value_columns.append(get(kind, len(names_by_kind[kind])).alias(name))
            names_by_kind[kind].append(name.upper())
        positions = [
            cells.places_of(names_by_kind[kind]).alias(kind) for kind in decoders
        ]
        # Per-variable codegen would soon exceed JIT limits, so decode each type in one transform.
        # The generator blocks predicate pushdown; each pushed filter would decode the record again.
        decoded = {kind: transform(kind, decode) for kind, decode in decoders.items()}
        return (
            self.raw_records(files, [*keep, *using, *positions])
            .select(*keep, "row_no", inline(array(make_struct(**decoded, **derived))))
            .select(*keep, "row_no", *value_columns, *derived)
        )

    def cells(self, files: DataFrame) -> DataFrame:
        """Return one row per file, record and variable, with ``text_value`` or ``number_value``."""
        unlabelled = transform("variables", lambda v: v.dropFields("label")).alias(
            "variables"
        )
        variable = col("variable")
        return (
            self.raw_records(files, ["file_id", unlabelled])
            .select(
                "file_id",
                "row_no",
                "record",
                explode_outer("variables").alias("variable"),
            )
            .select(
                "file_id",
                "row_no",
                variable["name"].alias("variable_name"),
                cells.text_cell(variable).alias("text_value"),
                cells.number_cell(variable).alias("number_value"),
            )
        )


def read_xpt(
    spark: SparkSession,
    location: str,
    file_name: str | None = None,
    encoding: str | None = "utf-8",
    skip_unsound: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a file, all ``.xpt`` files in a folder, or each study's ``file_name``, as a typed table.

    The result has ``folder``, ``file_name`` (when reading all files), ``row_no``, and the variables
    from the file headers. Variable names are lower-cased and get an underscore if they collide with
    one of those columns. A variable that is text in some files and numeric in others becomes text.

    :param encoding: UTF-8, a single-byte code page, or ``None`` to get text as raw bytes.
    :param skip_unsound: skip invalid files with a warning instead of raising an error.
    :param columns: the variables to read; defaults to all.
    """
    utf8 = encoding is not None and codecs.lookup(encoding).name == "utf-8"
    deliveries = Deliveries.at(spark, location)
    selected = deliveries.named([file_name]) if file_name else deliveries.data_sets()
    staged = TransportFiles.stage(selected, utf8=utf8, current_only=True)
    files = get_latest_files(staged.catalogue)
    invalid_files = files.where(col("status") != STATUS_OK).select(
        "folder", "file_name", "status"
    )
    if examples := invalid_files.take(MAX_ERROR_EXAMPLES):
        if not skip_unsound:
            raise DataError(f"some files cannot be read, such as {examples}")
        log.warning(
            "%d unsound files are skipped, such as %s", invalid_files.count(), examples
        )

    is_text_by_name = _merge_variable_types(files, columns)
    if not is_text_by_name:
        raise MissingInputError(
            f"there is no readable {file_name or 'file'} at {location}"
        )
    is_single_dataset = file_name or location.lower().endswith(".xpt")
    source_columns = ["folder"] if is_single_dataset else ["folder", "file_name"]
    aliases = disambiguate_names(
        list(is_text_by_name), reserved=[*source_columns, "row_no"]
    )
    numeric_names = [name for name, is_text in is_text_by_name.items() if not is_text]
    df = staged.records(
        files, list(is_text_by_name), numeric_names, keep=source_columns, convert=True
    )
    df = df.toDF(*source_columns, "row_no", *aliases)
    if utf8:
        return df
    text_columns = [
        alias for alias, is_text in zip(aliases, is_text_by_name.values()) if is_text
    ]
    binary_columns = {name: column(name).cast("binary") for name in text_columns}
    if encoding is None:
        return df.withColumns(binary_columns)
    return df.withColumns(
        {
            name: decode_code_page(data, encoding)
            for name, data in binary_columns.items()
        }
    )


def _find_superseded_file_ids(listing: Sequence[tuple[int, str, str]]) -> list[int]:
    """Return the ids of files superseded by a later file with the same folder and name."""
    latest_ids = {(folder, name): file_id for file_id, folder, name in sorted(listing)}
    return [
        file_id
        for file_id, folder, name in listing
        if latest_ids[folder, name] != file_id
    ]


def _merge_variable_types(
    files: DataFrame, columns: Sequence[str] | None
) -> dict[str, bool]:
    """Map each lower-case variable name, in column order, to whether any file stores it as text."""
    name, requested = lower("variable.name"), [name.lower() for name in columns or ()]
    variable_rows = (
        files.select(posexplode("variables").alias("position", "variable"))
        .where(name.isin(requested) if requested else lit(True))
        .groupBy(name.alias("name"))
        .agg(
            F.min("position").alias("position"),
            bool_or("variable.is_text").alias("is_text"),
        )
        .orderBy("position", "name")
        .take(len(requested) or MAX_VARIABLES + 1)
    )
    is_text_by_name = {row["name"]: row.is_text for row in variable_rows}
    if missing := [name for name in requested if name not in is_text_by_name]:
        raise MissingInputError(
            f"no readable file has the variable(s) {', '.join(missing)}"
        )
    if len(is_text_by_name) > MAX_VARIABLES and not requested:
        raise DataError(
            f"the files have over {MAX_VARIABLES} variables; choose some with columns"
        )
    return {name: is_text_by_name[name] for name in requested or is_text_by_name}


def _split_block_into_records() -> Column:
    return equal_pieces("data", col("row_width"), col("n_block_rows"))


def _validate_blocks(blocks: DataFrame, utf8: bool) -> DataFrame:
    """Check each block for extra members and invalid text. Block 0 carries the file metadata."""
    text_variables = F.filter(
        "header.member.variables", lambda variable: variable.is_text
    )

    def is_valid_text(records: Column) -> Column:
        return forall(
            text_variables,
            lambda v: forall(records, lambda r: is_utf8(cells.raw_cell(v, r))),
        )

    file = struct(*FILE_COLUMNS, "header", "members_in_header")
    return blocks.withColumn("row_width", col("header.member.row_width")).select(
        "file_id",
        "block_no",
        "data",
        "row_width",
        "rows_before",
        "n_block_rows",
        when(col("block_no") == 0, file).alias("file"),
        layout.count_member_headers("data").alias("n_members"),
        (once(_split_block_into_records(), is_valid_text) if utf8 else lit(True)).alias(
            "valid_text"
        ),
        lower("file_name").alias("dataset"),
    )


def _build_catalogue(validated_blocks: DataFrame) -> DataFrame:
    file = col("file")
    member = file.header.member
    status = first_match(
        [
            (~file.header.is_v5, "not_v5"),
            (file.members_in_header + col("n_members") > 1, "several_members"),
            (member.isNull(), "broken"),
            (~col("valid_text"), "bad_text"),
        ],
        STATUS_OK,
    )
    valid_member = when(status == STATUS_OK, member)
    return (
        validated_blocks.groupBy("file_id")
        .agg(
            any_value(file, True).alias("file"),
            F.sum("n_members").alias("n_members"),
            bool_and("valid_text").alias("valid_text"),
            F.max("block_no").alias("last_block"),
        )
        .select(
            *[file[name].alias(name) for name in FILE_COLUMNS],
            lower(file.file_name).alias("dataset"),
            status.alias("status"),
            valid_member["name"].alias("member_name"),
            valid_member.variables.alias("variables"),
            valid_member.n_rows.alias("n_rows"),
            "last_block",
        )
        .withColumn("places", cells.places_by_name(col("variables")))
    )
