"""Combine delivered files into the pooled tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    explode,
    lit,
    lower,
    map_keys,
    pmod,
)

from trialframe.functions.basics import typed_literal
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.ordering import running_sum, apply_window
from trialframe.operators.skew import salted_join
from trialframe.plans.transport.folders import file_name
from trialframe.plans.transport.standard import DATASET_VARIABLES
from trialframe.sources import paths
from trialframe.sources.tables import write_table
from trialframe.sources.xpt import Deliveries, TransportFiles
from trialframe.sources.xpt.reader import get_latest_files
from trialframe.workspace import checkpoint

# Pooled tables are hash-partitioned by study, so a run only rewrites the affected shards.
POOL_SHARDS = 16


def compute_row_offsets(files: TransportFiles, deliveries: Deliveries) -> DataFrame:
    """Return the latest files with arrival time and per-dataset row offset (``earlier_rows``)."""
    n_rows = coalesce("n_rows", lit(0))
    arrival_times = deliveries.files.select(
        "file_id", col("received_at").alias("loaded_at")
    )
    latest_files = get_latest_files(files.catalogue)
    return checkpoint(
        apply_window(
            latest_files,
            ["dataset"],
            ["file_id"],
            {"rows_through": running_sum(n_rows)},
        )
        .withColumn("earlier_rows", col("rows_through") - n_rows)
        .join(arrival_times, "file_id")
    )


def pool_dataset(
    files: TransportFiles, file_offsets: DataFrame, dataset: str
) -> DataFrame:
    """Pool a dataset's standard variables across studies, numbering rows in delivery order."""
    variables = DATASET_VARIABLES[dataset]
    dataset_file = file_name(dataset)
    columns = [v.name for v in variables]
    records = files.only(dataset_file).records(
        file_offsets.where(col("dataset") == dataset_file),
        columns,
        numbers=[v.name for v in variables if not v.is_text],
        keep=["earlier_rows", "loaded_at"],
        convert=True,
    )
    rec_no = col("earlier_rows") + col("row_no")
    return records.select(rec_no.alias(INPUT_ORDER_COLUMN), *columns, "loaded_at")


def list_nonstandard_items(
    deliveries: Deliveries, file_offsets: DataFrame
) -> DataFrame:
    """List nonstandard datasets, and each nonstandard ``variable_name`` in standard datasets."""
    standard = {
        file_name(d): [v.name.upper() for v in vs]
        for d, vs in DATASET_VARIABLES.items()
    }
    datasets = deliveries.data_sets().files.select(
        "folder", lower("file_name").alias("dataset")
    )
    standard_names = typed_literal(standard, "map<string,array<string>>")[
        col("dataset")
    ]
    extra_variable = explode(array_except(map_keys("places"), standard_names)).alias(
        "variable_name"
    )
    return file_offsets.select("folder", "dataset", extra_variable).unionByName(
        datasets.where(~col("dataset").isin(*standard)).distinct(),
        allowMissingColumns=True,
    )


def overwrite_studies(df: DataFrame, folders: DataFrame, path: str) -> DataFrame:
    """Replace all pooled rows of ``folders`` with ``df`` and return the full pooled table."""
    spark = df.sparkSession
    shard = pmod(F.hash("folder"), lit(POOL_SHARDS)).alias("shard")
    folders = checkpoint(folders.distinct())
    affected_shards = {row.shard for row in folders.select(shard).distinct().collect()}
    df = df.select("*", shard)
    reader = spark.read.schema(df.schema)
    empty_shards = set()
    if paths.exists(spark, path):
        existing_df = reader.parquet(path).where(col("shard").isin(*affected_shards))
        existing_df = salted_join(existing_df, folders, ["folder"], "left_anti")
        df = checkpoint(df.unionByName(existing_df))
        empty_shards = affected_shards - {
            row.shard for row in df.select("shard").distinct().collect()
        }
    writer = df.hint("rebalance", "shard").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="shard")
    for shard_id in empty_shards:
        write_table(df.drop("shard").limit(0), f"{path}/shard={shard_id}")
    return reader.parquet(path).drop("shard")
