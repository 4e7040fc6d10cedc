"""Helpers for running this subpackage's Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trialframe.functions.basics import ColumnOrName, column
from trialframe.sources import paths
from trialframe.sources.tables import read_table, get_table_path
from trialframe.workspace import generate_temp_path

# Input size limit per function call. Intermediate arrays can be tens of times larger.
SLICE_BYTES = 2 << 20

_SMALL_TABLE_BYTES = 128 << 20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in tasks, even on executors that do not have it installed."""
    # If the package is not a directory, it was imported from an archive Spark already distributes.
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    archive_uri = paths.get_qualified_uri(
        spark, generate_temp_path(spark, "library") + ".zip"
    )
    file_system, path = paths.resolve(spark, archive_uri)
    stream = file_system.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(archive_uri)
    _shipped_contexts.add(spark.sparkContext)


def read_texts(
    spark: SparkSession, data_dir: str, name: str, key: str, *required_columns: str
) -> DataFrame:
    """Read a text table that must contain ``key`` and ``required_columns``.

    Text processing is CPU-intensive, so a small table with fewer files than cores is repartitioned
    by ``key`` to use all cores.
    """
    df = read_table(spark, data_dir, name, [key, *required_columns])
    n_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores:
        return df
    is_small = (
        paths.get_total_bytes(spark, get_table_path(data_dir, name))
        < _SMALL_TABLE_BYTES
    )
    return df.repartition(n_cores, key) if is_small else df


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(text).cast("string"), lit(""))


def map_arrow(
    func: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply an Arrow function to a column, in slices of at most :data:`SLICE_BYTES` or one row."""
    ship_library(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                yield func(batch_slice).cast(arrow_type)

    # Mark as nondeterministic, or the optimiser inlines the UDF into filters and evaluates it twice.
    return arrow_udf(apply_in_slices, data_type).asNondeterministic()(values)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df)
    struct_df = df.withColumn(temp_column, struct_column)
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return next(name for n in count() if (name := f"_{n}") not in df.columns)


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Sample approximately ``size`` rows from the whole DataFrame, capped at ``size``."""
    return df.sample(min(1.0, size / max(df.count(), 1)), seed=0).limit(size)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])
    else:
        yield values
