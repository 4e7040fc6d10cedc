"""Exact co-occurrence counts for item pairs across groups.

A naive self-join within each group is quadratic in the size of the largest group. Three
optimisations avoid that without losing any pairs:

* Items below the minimum support cannot be part of a frequent pair and are pruned first.
* A pair with support ``m`` occurs in at least one group outside the ``m - 1`` largest. Those
  groups are excluded from the self-join and only add to the counts of pairs found elsewhere.
* The remaining groups are split into tiles of bounded size, which are joined in separate tasks
  and partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
)

from trialframe.operators.skew import find_hot_keys, salted_join
from trialframe.workspace import checkpoint

ITEMS_PER_TILE = 256
MAX_UNPAIRED_GROUPS = 64


def frequent_pairs(
    members: DataFrame,
    group_column: str,
    item_column: str,
    min_groups: int,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Find the item pairs that co-occur in at least ``min_groups`` groups.

    ``members`` must contain distinct, non-null (group, item) rows and is scanned several times.
    Returns ``item_a`` < ``item_b``, their co-occurrence count ``n_both``, and each item's group
    count as ``n_a`` and ``n_b``.
    """
    members = members.select(
        col(group_column).alias("group"), col(item_column).alias("item")
    )
    support = (
        members.groupBy("item").agg(count("*").alias("n")).where(col("n") >= min_groups)
    )
    members = checkpoint(salted_join(members, support, ["item"], "inner"))

    group_sizes = members.groupBy("group").agg(count("*").alias("width"))
    n_unpaired = min(max(min_groups - 1, 0), MAX_UNPAIRED_GROUPS)
    largest_groups = (
        group_sizes.orderBy(desc("width"), "group").limit(n_unpaired).collect()
    )
    in_largest_groups = col("group").isin([row.group for row in largest_groups])

    tile_counts = group_sizes.where(~in_largest_groups & (col("width") > 1)).select(
        "group", ceil(col("width") / items_per_tile).cast("int").alias("n_tiles")
    )
    remaining_members = members.where(~in_largest_groups).select("group", "item")
    pair_counts = _count_pairs(
        salted_join(
            remaining_members,
            tile_counts,
            ["group"],
            "inner",
            find_hot_keys(remaining_members, ["group"]),
        )
    )

    item_stats = members.groupBy("item", "n").agg(
        collect_list(when(in_largest_groups, col("group")))
    )
    n_both = col("n_paired") + size(array_intersect("widest_a", "widest_b"))
    return (
        pair_counts.join(item_stats.toDF("item_a", "n_a", "widest_a"), "item_a")
        .join(item_stats.toDF("item_b", "n_b", "widest_b"), "item_b")
        .select("item_a", "item_b", n_both.alias("n_both"), "n_a", "n_b")
        .where(col("n_both") >= min_groups)
    )


def _count_pairs(members: DataFrame) -> DataFrame:
    item_tile = pmod(F.hash("item"), col("n_tiles"))
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    left_df = members.select(
        "group",
        item_tile.alias("tile_a"),
        all_tiles.alias("tile_b"),
        col("item").alias("item_a"),
    )
    right_df = members.select(
        "group",
        all_tiles.alias("tile_a"),
        item_tile.alias("tile_b"),
        col("item").alias("item_b"),
    )
    # Force a sort-merge join: a broadcast join would process all of a group's tiles in one task.
    return (
        left_df.join(right_df.hint("merge"), ["group", "tile_a", "tile_b"])
        .where(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("n_paired"))
    )
