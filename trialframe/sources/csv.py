"""Read and write RFC 4180 CSV, written in parallel as a directory of part files with headers.

Null and '' are both written as an empty field. All other text is preserved, including quotes,
backslashes, line breaks and surrounding whitespace, which Spark's default options would corrupt.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    pmod,
    replace,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from trialframe.functions.basics import typed_literal
from trialframe.operators.skew import get_shuffle_partitions, repartition_by_keys
from trialframe.sources import paths, storage

ROWS_PER_FILE = 250_000

_MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Characters that Spark escapes in partition directory names.
_UNSAFE_PATH_CHARS = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV, overwriting any existing output."""
    df.write.mode("overwrite").options(emptyValue="", **_CSV_OPTIONS).csv(path)


def export_csv(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each table as CSV to a subdirectory named after it."""
    for name, table in tables.items():
        write_csv(table, f"{output_dir}/{name.lower()}")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on records that do not match the schema."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )


def write_csv_per_group(
    headers: DataFrame,
    rows: DataFrame,
    group_keys: Sequence[str],
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write many tables with different schemas in one job, each to a ``<key>=<value>`` directory.

    ``headers`` has one row per table: the group keys, ``names`` and ``n_rows``. ``rows`` has the
    group keys, a consecutive 1-based ``row_no`` and ``cells`` as strings. Large tables are split
    into several part files, which are written in parallel and each start with the header line.
    """

    def part_index(row_no: str) -> Column:
        return floor(greatest(col(row_no) - 1, lit(0)) / rows_per_file)

    parts = headers.withColumn("part", explode(sequence(lit(0), part_index("n_rows"))))
    _write_parts(parts, rows.withColumn("part", part_index("row_no")), group_keys, path)


def write_csv_rows(column_names: Sequence[str], rows: DataFrame, path: str) -> None:
    """Like :func:`write_csv`, for a table of any width packed into a single array column."""
    n_parts = get_shuffle_partitions(rows)
    parts = rows.sparkSession.range(n_parts).toDF("part")
    part_columns = {"part": pmod(xxhash64("cells"), lit(n_parts)), "row_no": lit(1)}
    header = typed_literal(list(column_names), "array<string>")
    rows = rows.toDF("cells").withColumns(part_columns)
    _write_parts(parts.withColumn("names", header), rows, [], path)


def _write_parts(
    parts: DataFrame, rows: DataFrame, group_keys: Sequence[str], path: str
) -> None:
    """Write one file per group and ``part``. Spark's writers support only one header per job."""
    spark = rows.sparkSession
    file_system, base_path = storage.open_file_system(
        paths.get_qualified_uri(spark, path)
    )
    partition_dirs = [
        concat(lit(f"{key}="), _escape_path_name(col(key))) for key in group_keys
    ]
    file_path = concat_ws(
        "/", lit(base_path), *partition_dirs, format_string("part-%05d.csv", "part")
    )
    header_lines = parts.select(
        *group_keys, "part", lit(0), _encode_csv_line("names"), file_path
    )
    data_lines = rows.select(
        *group_keys, "part", "row_no", _encode_csv_line("cells"), lit(None)
    )
    lines = header_lines.union(data_lines).toDF(
        *group_keys, "part", "row_no", "bytes", "path"
    )
    sorted_lines = repartition_by_keys(lines, *group_keys, "part").sortWithinPartitions(
        *group_keys, "part", "row_no"
    )

    # Clear the directory with an empty overwrite. _SUCCESS is added once all files are written.
    options = {"partitionOverwriteMode": "static", _MARK_SUCCESS_SETTING: False}
    parts.limit(0).write.mode("overwrite").options(**options).partitionBy("part").json(
        path
    )
    write_partition = partial(storage.write_files, file_system)
    written_paths = sorted_lines.select("path", "bytes").mapInArrow(
        write_partition, "path string"
    )
    written_paths.write.format("noop").mode("overwrite").save()
    paths.create_marker(spark, f"{path}/_SUCCESS")


def _escape_path_name(text: Column) -> Column:
    def escape_char(char: Column) -> Column:
        percent_encoded = format_string("%%%02X", F.ascii(char))
        return when(char.rlike(_UNSAFE_PATH_CHARS), percent_encoded).otherwise(char)

    return array_join(transform(split(text, ""), escape_char), "")


def _encode_csv_line(array_column: str) -> Column:
    def quote_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    line = array_join(transform(array_column, quote_field), ",", null_replacement="")
    return concat(line, lit("\n")).cast("binary")
