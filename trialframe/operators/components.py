"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with path length, and the edge count never exceeds that
of the input.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from trialframe.operators.skew import HotKeys, find_hot_keys, salted_join
from trialframe.sources.tables import write_table
from trialframe.workspace import checkpoint, scratch_folder


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest node in its component.

    Edges are undirected. Roots and isolated nodes are omitted from the result.
    """
    # Orient every edge from its larger endpoint (child) to its smaller endpoint (parent).
    endpoints = greatest(src_column, dst_column), least(src_column, dst_column)
    edges = (
        df.where(col(src_column) != col(dst_column))
        .select(*endpoints)
        .toDF("child", "parent")
    )
    # Materialise each iteration as a table. A checkpoint would retain the plan's size estimate,
    # which the joins multiply on every iteration until computing it stalls the optimiser.
    with scratch_folder(df.sparkSession, "components") as temp_dir:
        for iteration in count():
            edges = write_table(edges.distinct(), f"{temp_dir}/{iteration}")
            if _is_star_forest(edges):
                return checkpoint(edges.toDF("node", "root"))
            hot_keys = find_hot_keys(_edge_endpoints(edges), ["node"])
            edges = _small_star(_large_star(edges, hot_keys), hot_keys)


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.unpivot([], ["child", "parent"], "role", "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child is on exactly one edge, and so points directly to its root."""
    by_node = _edge_endpoints(edges).groupBy("node")
    is_unconverged = bool_or(col("role") == "child") & (F.count("*") > 1)
    return by_node.agg(is_unconverged.alias("tangled")).where("tangled").isEmpty()


def _with_min_parent(edges: DataFrame, join_key: str, hot_keys: HotKeys) -> DataFrame:
    min_parents = edges.groupBy("child").agg(F.min("parent")).toDF(join_key, "lowest")
    return salted_join(
        edges, min_parents, [join_key], hot=replace(hot_keys, keys=(join_key,))
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    return _with_min_parent(edges, "parent", hot_keys).select(
        "child", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each child and its other parents to the child's minimum parent."""
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    return _with_min_parent(edges, "child", hot_keys).select(
        new_child.alias("child"), col("lowest").alias("parent")
    )
