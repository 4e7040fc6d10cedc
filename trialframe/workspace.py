"""Shared storage for intermediate job results.

Data that must outlive an executor is written under ``spark.checkpoint.dir``, so losing a
node causes a few task retries rather than a job failure.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trialframe.errors import ConfigurationError
from trialframe.sources import paths


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access.

    A checkpoint directory must be configured, except in local mode, which falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder on shared storage"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="trialframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/trialframe/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`generate_temp_path` and delete it recursively on exit."""
    temp_dir = generate_temp_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        file_system, path = paths.resolve(spark, temp_dir)
        file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
