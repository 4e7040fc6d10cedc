"""Skew-tolerant row numbering and window functions.

A native window function sorts each group in a single task. Here, hot groups are instead
range-partitioned and processed in parallel, and the results in each range are then adjusted
using one-row summaries of the group's other ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from trialframe.functions.basics import ColumnOrName, column, typed_literal
from trialframe.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from trialframe.workspace import checkpoint


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per range partition."""

    over_rows: Callable[[WindowSpec], Column]
    """Applies the window function to the ordered rows of a group or of one of its ranges."""
    summary: Column
    """The partial aggregate of a range, used to adjust the other ranges."""
    over_ranges: Callable[[Column, WindowSpec], Column]
    """Computes a range's carry-over value from the summaries of its group's ordered ranges."""
    stitch: Callable[[Column, Column, WindowSpec], Column]
    """Combines the range-local value and the carry-over value into the final result."""


WindowFn = Callable[[DataFrame, Mapping[str, WindowMeasure]], DataFrame]


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum of a non-null ``value`` per group, including the current row."""
    frame_start = Window.unboundedPreceding
    return WindowMeasure(
        over_rows=lambda window: F.sum(value).over(window.rowsBetween(frame_start, 0)),
        summary=F.sum(value),
        over_ranges=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(frame_start, -1)
        ),
        stitch=lambda local_sum, offset, _: local_sum + coalesce(offset, lit(0)),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


def lag(value: ColumnOrName) -> WindowMeasure:
    """Return ``value`` from the previous row, or null for the first row of a group."""
    return _offset_measure(value, F.lag, max_by(value, "_index"))


def lead(value: ColumnOrName) -> WindowMeasure:
    """Return ``value`` from the next row, or null for the last row of a group."""
    return _offset_measure(value, F.lead, min_by(value, "_index"))


def group_aggregate(
    agg_fn: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> WindowMeasure:
    """Aggregate ``value`` over the whole group with ``F.sum``, ``F.min`` or ``F.max``."""

    def aggregate_unbounded(values: ColumnOrName, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return agg_fn(values).over(frame)

    return WindowMeasure(
        over_rows=lambda window: aggregate_unbounded(value, window),
        summary=agg_fn(value),
        over_ranges=aggregate_unbounded,
        stitch=lambda _local_value, group_value, _window: group_value,
    )


def apply_window(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``measures`` computed over each group's rows in ``order``, for groups of any size.

    ``order`` must be unique within each group. Pass ``hot`` to reuse precomputed hot keys.
    """
    return apply_window_steps(
        df,
        partition_cols,
        order,
        lambda rows, window_fn: window_fn(rows, measures),
        hot,
    )


def apply_window_steps(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    steps: Callable[[DataFrame, WindowFn], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`apply_window`, for chained window steps that depend on earlier results.

    ``steps`` receives a DataFrame of complete groups and the window function to use on it. It is
    called once for the non-hot groups and once for the hot groups, if there are any.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*order)

    def apply_native(
        rows: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        return rows.withColumns(
            {name: m.over_rows(window) for name, m in measures.items()}
        )

    def apply_by_range(
        rows: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        return _apply_window_by_range(rows, partition_cols, order, measures)

    if hot is None:
        hot = find_hot_keys(df, partition_cols)
    if not hot:
        return steps(df, apply_native)
    non_hot_df = steps(df.where(~hot.is_hot), apply_native)
    return non_hot_df.unionByName(steps(df.where(hot.is_hot), apply_by_range))


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort globally and prepend a consecutive 1-based row number, using a single shuffle."""
    partitioned_df = _range_partition(df, order)
    # Safe to collect: one row per shuffle partition.
    range_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_index"), count("*")).collect()
    )
    offsets = [0] * get_shuffle_partitions(df)
    next_number = 1
    for range_id, first_index, n_rows in sorted(range_stats):
        offsets[range_id] = next_number - first_index
        next_number += n_rows
    row_num = col("_index") + typed_literal(offsets, "array<long>")[col("_range")]
    return partitioned_df.select(row_num.alias(output_col), *map(column, df.columns))


def get_top_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows overall, or per ``by`` group, with a 1-based ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    if by:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn(rank_col, rank).where(col(rank_col) <= k)
    top_df = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(rank_col, (monotonically_increasing_id() + 1).cast("int"))


def _offset_measure(
    value: ColumnOrName,
    offset_fn: Callable[[ColumnOrName], Column],
    boundary_value: Column,
) -> WindowMeasure:
    def stitch(local_value: Column, carry_over: Column, window: WindowSpec) -> Column:
        return when(offset_fn("_index").over(window).isNull(), carry_over).otherwise(
            local_value
        )

    return WindowMeasure(
        over_rows=lambda window: offset_fn(value).over(window),
        summary=boundary_value,
        over_ranges=lambda boundary, window: offset_fn(boundary).over(window),
        stitch=stitch,
    )


def _range_partition(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and a consecutive ``_index``.

    ``_index`` is only consecutive within a range. Range boundaries are resampled on every
    evaluation, so the result is checkpointed to keep them stable for downstream readers.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df), *order
    ).sortWithinPartitions(*order)
    return checkpoint(
        partitioned_df.withColumns(
            {"_range": spark_partition_id(), "_index": monotonically_increasing_id()}
        )
    )


def _apply_window_by_range(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    # Wrap the group key in a struct to make the join below null-safe.
    partitioned_df = _range_partition(df, [*partition_cols, *order]).withColumn(
        "_group", struct(*partition_cols)
    )
    range_window = Window.partitionBy("_group").orderBy("_range")
    row_window = Window.partitionBy("_group", "_range").orderBy("_index")
    # Safe to broadcast: at most one row per shuffle partition plus one per hot key.
    carry_over_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*[m.summary.alias(name) for name, m in measures.items()])
        .select(
            "_group",
            "_range",
            struct(
                *[
                    m.over_ranges(col(name), range_window).alias(name)
                    for name, m in measures.items()
                ]
            ).alias("_carried"),
        )
    )
    result_cols = {
        name: m.stitch(m.over_rows(row_window), col("_carried")[name], row_window)
        for name, m in measures.items()
    }
    # Repartition explicitly: duplicates compress so well that AQE would coalesce them into one task.
    return (
        partitioned_df.repartitionById(get_shuffle_partitions(df), "_range")
        .join(broadcast(carry_over_df), ["_group", "_range"])
        .withColumns(result_cols)
        .drop("_group", "_range", "_index", "_carried")
    )
