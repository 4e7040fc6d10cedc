"""Utilities for splitting pooled tables into deliveries by load time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from trialframe.functions.basics import column
from trialframe.operators.reshape import union_tables

DEFAULT_CUTOFF_DATES = ("2019-01-01", "2022-01-01")


def loaded_before(cut: str) -> Column:
    """Return a predicate for rows loaded before an ISO 8601 date or local timestamp."""
    cutoff_ts = lit(datetime.fromisoformat(cut).isoformat()).cast("timestamp_ntz")
    return col("loaded_at") < cutoff_ts


def build_delivery_filters(
    cutoffs: Sequence[str], first_delivery: int = 1
) -> dict[int, Column]:
    """Map delivery numbers to filters for the periods before, between and after the cutoffs."""
    sorted_cutoffs = sorted(cutoffs, key=datetime.fromisoformat)
    before_filters = [lit(False), *map(loaded_before, sorted_cutoffs), lit(True)]
    return {
        i: ~start & end
        for i, (start, end) in enumerate(pairwise(before_filters), first_delivery)
    }


def make_batch_name(delivery: int | str, *tables: DataFrame) -> str:
    """Build a batch name from the delivery ID and a checksum, so changed data is not skipped."""
    row_hashes = union_tables(
        table.select(
            xxhash64(lit(table_index), *map(column, table.columns)).alias("hash")
        )
        for table_index, table in enumerate(tables)
    )
    n_rows, checksum = row_hashes.agg(
        count("*"), F.sum(col("hash").cast("decimal(28)"))
    ).first()
    return f"{delivery}.{n_rows}.{int(checksum or 0) % 2**64:016x}"
