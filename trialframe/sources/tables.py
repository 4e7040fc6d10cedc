"""Read pooled SDTM tables from ``<folder>/<name>.parquet`` and write job output as Parquet."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trialframe.errors import MissingInputError
from trialframe.functions.basics import column
from trialframe.functions.numbers import field_value
from trialframe.operators.columns import require_columns
from trialframe.sources import paths

log = logging.getLogger(__name__)

# Ingestion metadata (where and when a record arrived), which is not part of the record's content.
INGESTION_COLUMNS = ("rec_no", "loaded_at")

# Spark's default reader batch of 4,096 rows takes gigabytes when each value is a whole file.
_LARGE_VALUES_PER_BATCH = 4


def domain_table(domain: str) -> str:
    """Return the pooled table name for a domain such as 'DM' or 'SUPPAE'."""
    return f"sdtm_{domain.lower()}"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return paths.exists(spark, get_table_path(data_dir, name))


def require_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise :class:`MissingInputError` if the table does not exist in ``data_dir``."""
    if not has_table(spark, data_dir, name):
        raise MissingInputError(f"the table {name} is missing from {data_dir}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a table, raising a clear error if it or any of ``required_columns`` is missing."""
    require_table(spark, data_dir, name)
    df = standardise(spark.read.parquet(get_table_path(data_dir, name)))
    require_columns(df, required_columns, name)
    return df


def read_large_values(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, for a table whose individual values can be megabytes in size."""
    df = read_table(create_large_value_session(spark), data_dir, name)
    # A scan keeps the config of the session that created it, while a union uses the session of its
    # left side. Starting from an empty DataFrame binds the result to the caller's session.
    empty_df = (
        spark.range(0).select(*[lit(None).alias(name) for name in df.columns]).limit(0)
    )
    return empty_df.union(df)


def create_large_value_session(spark: SparkSession) -> SparkSession:
    """Clone a session with a small Parquet reader batch size, leaving the original unchanged."""
    new_session = spark.newSession()
    settings = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    settings["spark.sql.parquet.columnarReaderBatchSize"] = str(_LARGE_VALUES_PER_BATCH)
    # Unlike ``conf.set``, the constructor also accepts start-up settings left by a session builder.
    return SparkSession(spark.sparkContext, new_session._jsparkSession, settings)


def read_domain(spark: SparkSession, data_dir: str, domain: str) -> DataFrame:
    """Read the pooled table of one domain."""
    return read_table(spark, data_dir, domain_table(domain))


def read_domains(spark: SparkSession, data_dir: str, *domains: str) -> list[DataFrame]:
    """Read the pooled tables of several domains, in the order given."""
    return [read_domain(spark, data_dir, domain) for domain in domains]


def standardise(df: DataFrame) -> DataFrame:
    """Convert column names to lower case and normalise missing numeric values to null."""
    return df.select(
        *[field_value(field).alias(field.name.lower()) for field in df.schema]
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, overwriting any existing output, and return the written table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(column, df.columns))
    )


def write_report(df: DataFrame, path: str, description: str) -> DataFrame:
    """Write a job's rejected rows, log a warning if there are any, and return the written table."""
    report_df = write_table(df, path)
    if count := report_df.count():
        log.warning("%d %s; see %s", count, description, path)
    return report_df
