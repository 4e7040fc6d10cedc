"""Joins between tables that share column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    inline,
    lit,
    struct,
    when,
)

from trialframe.functions.basics import column, make_struct
from trialframe.operators.columns import rename_columns
from trialframe.operators.reshape import union_tables
from trialframe.operators.skew import find_hot_keys, salted_join


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = False,
) -> DataFrame:
    """Left join on ``keys``, adding ``suffixes`` to non-key columns present in both tables.

    Handles key skew on either side. Null keys never match unless ``null_safe`` is set.
    """
    shared_cols = set(left.columns) & set(right.columns) - set(keys)
    left = rename_columns(left, {name: name + suffixes[0] for name in shared_cols})
    right = rename_columns(right, {name: name + suffixes[1] for name in shared_cols})
    output_cols = left.columns + [name for name in right.columns if name not in keys]
    if null_safe:
        # Join on a struct, since struct equality is null-safe for its fields.
        left = left.withColumn("_key", struct(*keys))
        right = right.withColumn("_key", struct(*keys)).drop(*keys)
        keys = ["_key"]
    return _join_many_to_many(left, right, keys).select(*map(column, output_cols))


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, which can be of any size."""
    matched_df = salted_join(left, right.select(*keys).distinct(), keys, "left_semi")
    return matched_df.select(*map(column, left.columns))


def compare_tables(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two tables on a unique key, returning added rows, removed rows and changed cells.

    Values are reported as strings. The comparison is null-safe, and null differs from ''.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    old_row, new_row = col("_old"), col("_new")

    def build_change(kind: str, name: str = "") -> Column:
        old_value, new_value = (
            lit(row[name] if name else None).cast("string")
            for row in (old_row, new_row)
        )
        return make_struct(
            change_kind=kind,
            variable_name=name,
            old_value=old_value,
            new_value=new_value,
        )

    cell_changes = [
        when(~old_row[c].eqNullSafe(new_row[c]), build_change("changed", c))
        for c in value_cols
    ]
    changes = (
        when(old_row.isNull(), array(build_change("added")))
        .when(new_row.isNull(), array(build_change("removed")))
        .otherwise(array_compact(array(*cell_changes)))
    )
    row_struct = struct(*map(column, value_cols))
    return (
        old_df.select(*keys, row_struct.alias("_old"))
        .join(new_df.select(*keys, row_struct.alias("_new")), list(keys), "full")
        .where(~old_row.eqNullSafe(new_row))
        .select(*keys, inline(changes))
    )


def _join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with salting, swapping the join sides for keys that are hot in ``right``."""
    right = right.dropna(subset=list(keys))
    hot_keys = find_hot_keys(right, keys)
    if not hot_keys:
        return salted_join(left, right, keys)
    hot_left = left.where(hot_keys.is_hot)
    hot_right = right.where(hot_keys.is_hot)
    # Only a few keys per partition, so safe to broadcast. A left key may be just a hash collision.
    hot_keys_df = broadcast(hot_right.select(*keys).distinct())
    return union_tables(
        [
            salted_join(
                left.where(~hot_keys.is_hot), right.where(~hot_keys.is_hot), keys
            ),
            salted_join(hot_right, hot_left, keys, "inner", hot_keys),
            hot_left.join(hot_keys_df, list(keys), "left_anti"),
        ]
    )
