"""Hot key detection and salted joins for skewed data.

Pooled trial data is inherently skewed: feeds attribute unassigned events to a single subject, and
one study can be far larger than the rest. Adaptive query execution (AQE) splits a skewed join only
when both sides come directly from a shuffle, which excludes the usual join to a per-subject
aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from trialframe.functions.basics import column, typed_literal
from trialframe.operators import INPUT_ORDER_COLUMN

HOT_KEY_THRESHOLD_CONF = "spark.trialframe.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000

# Salts are hash-partitioned, so using several per partition balances the load.
SALTS_PER_PARTITION = 4
# Sampling this many rows of a key estimates its row count to within about 5%.
_SAMPLE_ROWS_PER_HOT_KEY = 500
# A task can sort or aggregate this many rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 200_000

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys in a table. They affect partitioning only, never the result.

    The column expressions are valid for any DataFrame with the same key columns and types.
    """

    keys: tuple[str, ...]
    weights: Mapping[int, int]
    """Mapping from each hot key's hash to its relative row count."""

    def __bool__(self) -> bool:
        return bool(self.weights)

    @cached_property
    def is_hot(self) -> Column:
        """Predicate that is true for rows with a hot key."""
        return _key_hash(self.keys).isin(*self.weights)

    def shares(self, budget: int) -> dict[int, int]:
        """Allocate ``budget`` salts to the hot keys in proportion to weight, rounding up."""
        total = sum(self.weights.values())
        return {
            key: math.ceil(budget * weight / total)
            for key, weight in self.weights.items()
        }

    def n_salts(self, budget: int) -> Column:
        """Return the salt count for each row's key (see :meth:`shares`), or 1 if it is not hot."""
        salt_counts = self.shares(budget)
        salt_count_map = map_from_arrays(
            typed_literal([*salt_counts], "array<long>"),
            typed_literal([*salt_counts.values()], "array<int>"),
        )
        return when(self.is_hot, salt_count_map[_key_hash(self.keys)]).otherwise(1)


def hot_key_rows(df: DataFrame) -> int:
    """Return the session's row count threshold above which a key is considered hot."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by estimating row counts from a sample of the key columns.

    A key near the threshold may be classified either way, which affects only partitioning.
    The number of keys returned is capped at the salt budget: any key beyond the cap has less than
    a quarter of the rows of an average partition.
    """
    threshold = hot_key_rows(df)
    sample_fraction = _SAMPLE_ROWS_PER_HOT_KEY / max(
        threshold, _SAMPLE_ROWS_PER_HOT_KEY
    )
    hot_key_counts = (
        df.select(_key_hash(keys).alias("key_hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .where(col("count") > sample_fraction * threshold)
        .orderBy(desc("count"), "key_hash")
        .limit(get_salt_budget(df))
    )
    return HotKeys(tuple(keys), dict(hot_key_counts.collect()))


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys to handle arbitrary skew in ``fact_df``.

    Rows with hot keys are distributed across all shuffle partitions, and only the ``lookup_df``
    rows for those keys are replicated: a few copies per partition in total, regardless of the
    number of hot keys. The salt is a hash of ``spread_by`` (by default the record number if
    present, otherwise all columns), so partitioning is deterministic across task retries.

    Pass ``hot`` to reuse hot keys detected earlier or on a table cheaper to scan than ``fact_df``.
    """
    key_types = [
        [dict(side.dtypes).get(key) for key in keys] for side in (fact_df, lookup_df)
    ]
    if key_types[0] != key_types[1]:
        raise ValueError(
            f"the keys {list(keys)} must hash alike, but their types are {key_types}"
        )
    if hot is None:
        hot = find_hot_keys(fact_df, keys)
    if not hot:
        return fact_df.join(lookup_df, list(keys), how)

    if spread_by is None:
        spread_by = (
            [INPUT_ORDER_COLUMN]
            if INPUT_ORDER_COLUMN in fact_df.columns
            else fact_df.columns
        )
    n_salts = hot.n_salts(get_salt_budget(fact_df))
    salted_df = fact_df.withColumn(
        "_salt", pmod(F.hash(*map(column, spread_by)), n_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def reduce_per_key(
    df: DataFrame,
    hot: HotKeys,
    n_rows: int,
    reduce_fn: Callable[[DataFrame, HotKeys], DataFrame],
) -> DataFrame:
    """Apply joins and aggregations keyed on ``hot.keys``, processing hot keys separately.

    Non-hot keys gain little from partial aggregation, so their rows are repartitioned once and
    ``reduce_fn`` needs no further shuffle. Hot keys are reduced in stages across many tasks.
    ``reduce_fn`` is called with each subset and its hot keys. ``n_rows`` is the approximate total
    row count.
    """
    non_hot_df = df.where(~hot.is_hot) if hot else df
    reduced_df = reduce_fn(
        repartition_by_keys(non_hot_df, *hot.keys, n_rows=n_rows), HotKeys(hot.keys, {})
    )
    return (
        reduced_df.unionByName(reduce_fn(df.where(hot.is_hot), hot))
        if hot
        else reduced_df
    )


def repartition_by_keys(df: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Hash-partition across all shuffle partitions, for rows that cost more than their size implies.

    The partition count is explicit so that AQE does not coalesce the partitions. It is increased
    if ``n_rows`` would give a task more than :data:`ROWS_PER_TASK` rows.
    """
    return df.repartition(
        max(get_shuffle_partitions(df), math.ceil(n_rows / ROWS_PER_TASK)), *keys
    )


def get_salt_budget(df: DataFrame) -> int:
    """Return the total number of salts for hot keys, which scales with the shuffle partitions."""
    return SALTS_PER_PARTITION * get_shuffle_partitions(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(column, keys))
