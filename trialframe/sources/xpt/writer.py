"""Write a DataFrame as one version 5 transport file per group.

Rows are sorted, encoded and packed into blocks in parallel, even within a single large group.
Each file is written by one task, which only copies the encoded blocks.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    date_from_unix_date,
    floor,
    greatest,
    inline,
    lit,
    lpad,
    nanvl,
    octet_length,
    overlay,
    pmod,
    raise_error,
    regexp_replace,
    repeat,
    rpad,
    sha2,
    sort_array,
    substring,
    transform,
    unhex,
    unix_date,
    upper,
    when,
    zip_with,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from trialframe.functions.basics import make_struct
from trialframe.functions.codes import first_match
from trialframe.functions.text import is_non_empty
from trialframe.operators.ordering import row_number, apply_window
from trialframe.operators.skew import find_hot_keys, salted_join
from trialframe.sources import paths, storage
from trialframe.sources.csv import write_csv
from trialframe.sources.xpt import cells, layout
from trialframe.workspace import checkpoint

ROWS_PER_BLOCK = 500
# Days from the SAS epoch (1960-01-01), on which stored dates are based, to the Unix epoch.
SAS_EPOCH_OFFSET = 3653

_SAS_NAME_PATTERN = re.compile(r"[A-Za-z_]\w{0,7}", re.ASCII)
_MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()


def unwritable_reason(df: DataFrame, by: str) -> Column:
    """Return why a row cannot be written as XPT, or null if it can. Values are never truncated."""
    rules = [(~is_non_empty(by), f"{by} is missing")]
    for field in df.schema:
        if _is_text(field):
            too_long = octet_length(field.name) > layout.MAX_TEXT_BYTES
            rules.append(
                (too_long, f"{field.name} is over {layout.MAX_TEXT_BYTES} bytes")
            )
        elif isinstance(field.dataType, DoubleType | FloatType):
            magnitude = nanvl(F.abs(field.name), lit(0.0))
            in_range = (magnitude == 0) | (magnitude >= cells.SMALLEST_MAGNITUDE) & (
                magnitude < cells.MAGNITUDE_LIMIT
            )
            rules.append((~in_range, f"{field.name} is out of range"))
    return first_match(rules)


def from_stored_number(number: Column, data_type: DataType) -> Column:
    """Convert a number written by :func:`write_xpt` back to its original data type."""
    if isinstance(data_type, DateType):
        return date_from_unix_date(number.cast("int") - SAS_EPOCH_OFFSET)
    return number.cast(data_type)


def write_xpt(
    df: DataFrame,
    path: str,
    member: str,
    by: str,
    order_by: Sequence[str],
    labels: Mapping[str, str] | None = None,
) -> None:
    """Write ``<path>/<value of by>/<member>.xpt`` and an index, overwriting any existing output.

    Text variables are sized to their longest value in each file. Any row with an
    :func:`unwritable_reason` fails the job, so filter out such rows first.
    """
    if invalid_names := [
        name for name in (member, *df.columns) if not _SAS_NAME_PATTERN.fullmatch(name)
    ]:
        raise ValueError(
            f"names must be up to 8 letters, digits or underscores: {invalid_names}"
        )
    file_system, base_path = storage.open_file_system(
        paths.get_qualified_uri(df.sparkSession, path)
    )
    files = checkpoint(_plan_files(df, member, by))
    write_csv(files.select(by, "file", "n_rows"), path)

    header = _build_header(member, df.schema, labels or {}, col("widths"))
    n_spaces = pmod(-col("n_rows") * _sum_array(col("widths")), layout.RECORD_BYTES)
    padding = repeat(lit(" "), n_spaces.cast("int")).cast("binary")
    header_and_padding = array(
        make_struct(block_no=-1, bytes=header),
        make_struct(block_no=col("n_rows"), bytes=padding),
    )
    blocks = _encode_blocks(df, files, by, order_by).unionByName(
        files.select("file", inline(header_and_padding))
    )

    blocks_with_path = blocks.withColumn("path", concat(lit(f"{base_path}/"), "file"))
    sorted_blocks = blocks_with_path.repartition("path").sortWithinPartitions(
        "path", "block_no"
    )
    written = sorted_blocks.mapInArrow(
        partial(storage.write_files, file_system), "path string"
    )
    written.write.format("noop").mode("overwrite").save()


def _plan_files(df: DataFrame, member: str, by: str) -> DataFrame:
    """Return each group's output ``file``, ``n_rows`` and variable ``widths``."""

    def get_width(field: StructField) -> Column:
        if _is_text(field):
            return greatest(F.max(octet_length(field.name)), lit(1))
        return lit(layout.NUMBER_BYTES)

    return (
        df.groupBy(by)
        .agg(
            count("*").alias("n_rows"),
            array(*map(get_width, df.schema)).alias("widths"),
        )
        .withColumn(
            "file", concat(_build_folder_name(by), lit(f"/{member.lower()}.xpt"))
        )
    )


def _encode_blocks(
    df: DataFrame, files: DataFrame, by: str, order_by: Sequence[str]
) -> DataFrame:
    """Encode consecutive rows into blocks with columns ``file``, ``block_no`` and ``bytes``."""
    hot_keys = find_hot_keys(df, [by])
    numbered = apply_window(df, [by], order_by, {"row_number": row_number()}, hot_keys)
    # These names exceed the 8-character SAS limit, so they cannot collide with a variable name.
    layouts = files.select(by, "file", "widths").toDF(
        by, "target_file", "target_widths"
    )
    reason = unwritable_reason(df, by)
    values = zip_with(
        array(*map(_to_stored_value, df.schema)), "target_widths", _encode_value
    )
    record = when(reason.isNull(), _concat_bytes(values)).otherwise(raise_error(reason))
    return (
        salted_join(numbered, layouts, [by], hot=hot_keys, spread_by=["row_number"])
        .select(
            col("target_file").alias("file"),
            floor((col("row_number") - 1) / ROWS_PER_BLOCK).alias("block_no"),
            F.struct("row_number", record.alias("record")).alias("row"),
        )
        .groupBy("file", "block_no")
        .agg(_concat_bytes(sort_array(collect_list("row")).record).alias("bytes"))
    )


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _build_folder_name(by: str) -> Column:
    """Return the group value if it is a safe folder name, or else a sanitised name plus a hash."""
    sanitised = regexp_replace(substring(upper(by), 1, 100), "[^A-Z0-9-]", "-")
    return when(sanitised == col(by), sanitised).otherwise(
        concat_ws("~", sanitised, sha2(by, 256))
    )


def _to_stored_value(field: StructField) -> Column:
    """Convert a column to an XPT value: a struct with either non-null ``text`` or a ``number``."""
    value = col(field.name)
    if _is_text(field):
        return make_struct(text=coalesce(value, lit("")), number=None)
    if isinstance(field.dataType, DateType):
        value = unix_date(value) + SAS_EPOCH_OFFSET
    elif not isinstance(field.dataType, NumericType):
        raise ValueError(f"{field.name} is neither text, a number nor a date")
    return make_struct(text=None, number=value.cast("double"))


def _encode_value(value: Column, width: Column) -> Column:
    padded = rpad(value.text.cast("binary"), width, lit(b" "))
    return coalesce(padded, cells.encode_number(value.number.cast("double")))


def _concat_bytes(parts: Column) -> Column:
    return array_join(parts.cast("array<string>"), "").cast("binary")


def _sum_array(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _to_big_endian_bytes(number: Column, n_bytes: int) -> Column:
    return unhex(lpad(F.hex(number), 2 * n_bytes, "0"))


def _build_header(
    member: str, schema: StructType, labels: Mapping[str, str], widths: Column
) -> Column:
    """Build the header bytes before the first row. Only widths and offsets vary between files."""
    descriptors = array(
        *[
            lit(_build_descriptor(variable_no, field, labels.get(field.name, "")))
            for variable_no, field in enumerate(schema, 1)
        ]
    )

    def set_width_and_offset(descriptor: Column, i: Column) -> Column:
        with_width = overlay(descriptor, _to_big_endian_bytes(widths[i], 2), 5)
        return overlay(
            with_width, _to_big_endian_bytes(_sum_array(F.slice(widths, 1, i)), 4), 85
        )

    padding = b" " * (-len(schema) * layout.DESCRIPTOR_BYTES % layout.RECORD_BYTES)
    return concat(
        lit(_build_preamble(member, len(schema))),
        _concat_bytes(transform(descriptors, set_width_and_offset)),
        lit(padding + layout.header_record("OBS")),
    )


def _build_preamble(member: str, n_variables: int) -> bytes:
    now = datetime.now()
    timestamp = f"{now:%d}{_MONTHS[now.month - 1]}{now:%y:%H:%M:%S}"

    def build_metadata(name: str, kind: str) -> bytes:
        return f"{'SAS':<8}{name:<8}{kind:<8}{'9.4':<8}{'Spark':<32}{timestamp}{timestamp:<80}".encode()

    return b"".join(
        [
            layout.header_record("LIBRARY"),
            build_metadata("SAS", "SASLIB"),
            layout.header_record("MEMBER", f"{160:020d}{layout.DESCRIPTOR_BYTES:010d}"),
            layout.header_record("DSCRPTR"),
            build_metadata(member.upper(), "SASDATA"),
            layout.header_record("NAMESTR", f"{n_variables:010d}{0:020d}"),
        ]
    )


def _build_descriptor(variable_no: int, field: StructField, label: str) -> bytes:
    """Build a variable's NAMESTR descriptor, with zero placeholders for its width and offset."""
    if len(label.encode()) > layout.LABEL_BYTES:
        raise ValueError(
            f"the label of {field.name} is over {layout.LABEL_BYTES} bytes"
        )
    format_name, format_width = (
        ("DATE", 9) if isinstance(field.dataType, DateType) else ("", 0)
    )
    type_code = layout.TEXT_TYPE if _is_text(field) else layout.NUMBER_TYPE
    return struct.pack(
        ">h4xh8s40s8sh6x8s60x",
        type_code,
        variable_no,
        field.name.upper().encode().ljust(layout.NAME_BYTES),
        label.encode().ljust(layout.LABEL_BYTES),
        format_name.encode().ljust(8),
        format_width,
        b" " * 8,
    )
