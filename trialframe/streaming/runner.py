"""Helpers for reading tables as streams and running queries with the available-now trigger."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from trialframe.functions.basics import typed_literal
from trialframe.operators.skew import HotKeys, find_hot_keys, get_salt_budget
from trialframe.sources import paths
from trialframe.sources.stored import StoredTable
from trialframe.sources.tables import (
    require_table,
    standardise,
    get_table_path,
    write_table,
)

FEED_SCHEMAS = {
    "sdtm_ae": """
        rec_no bigint, studyid string, domain string, usubjid string, aeseq double, aeterm string,
        aedecod string, aebodsys string, aesev string, aeser string, aerel string, aeout string,
        aestdtc string, aeendtc string, loaded_at timestamp_ntz""",
    "sdtm_ds": """
        rec_no bigint, studyid string, domain string, usubjid string, dsseq double, dsgrpid string,
        dscat string, dsterm string, dsdecod string, dsstdtc string, loaded_at timestamp_ntz""",
    "xpt_files": "file_id bigint, folder string, file_name string, file_bytes binary",
}

BATCH_BYTES_SETTING = "spark.trialframe.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30


def read_feed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files in its directory."""
    require_table(spark, data_dir, table_name)
    # Spark can stream a single file only through a glob pattern; a directory works either way.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    reader = spark.readStream.schema(FEED_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )
    return standardise(reader.parquet(get_table_path(escaped_dir, f"{{{table_name}}}")))


def load_or_create_hot_salts(
    spark: SparkSession, data_dir: str, table_name: str, keys: Sequence[str], path: str
) -> HotKeys:
    """Load the salt count for each hot key in a feed, computing and saving it on the first run.

    The streaming state is partitioned using these counts, so later runs must not recompute them.
    """
    if not paths.exists(spark, f"{path}/_PINNED"):
        snapshot = spark.read.schema(FEED_SCHEMAS[table_name]).parquet(
            get_table_path(data_dir, table_name)
        )
        salt_counts = find_hot_keys(snapshot, keys).shares(get_salt_budget(snapshot))
        salt_counts_col = typed_literal(
            [*salt_counts.items()], "array<array<long>>"
        ).alias("shares")
        write_table(spark.range(1, numPartitions=1).select(salt_counts_col), path)
        paths.create_marker(spark, f"{path}/_PINNED")
    return HotKeys(tuple(keys), dict(spark.read.parquet(path).first().shares))


class Sink(Protocol):
    """Destination for the micro-batches of a streaming query."""

    def add(self, batch: DataFrame, batch_id: int | str) -> None:
        """Write a batch. Must be idempotent, as a restart can replay it with the same ID."""

    def exists(self) -> bool:
        """Return whether any batch has been written."""

    def read(self) -> DataFrame:
        """Return the current result."""


@dataclass(frozen=True)
class TableSink(StoredTable):
    """Sink that writes streaming output to a stored table without transforming it."""

    def add(self, batch: DataFrame, batch_id: int | str) -> None:
        """Append a batch, or upsert it if the table has keys."""
        if self.has_batch(batch_id):
            # Evaluate the replayed batch anyway, or the streaming state will not advance.
            batch.write.format("noop").mode("overwrite").save()
        else:
            self.write(batch_id, batch)


def run_available_now(
    stream: DataFrame, sink: Sink, output_dir: str, output_mode: str
) -> DataFrame:
    """Process all new data since the last run, stop the query, and return the sink's result."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink.add)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not sink.exists():
        sink.add(stream.sparkSession.createDataFrame([], stream.schema), "nothing-yet")
    return sink.read()
