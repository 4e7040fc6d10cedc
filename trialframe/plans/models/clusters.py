"""Grouping subjects by the body systems in which their adverse events occur (k-means).

Profiles are sparse, so the work follows the events and not the number of body systems.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    md5,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from trialframe.errors import ConvergenceError, DataError
from trialframe.functions.basics import make_struct
from trialframe.functions.text import is_non_empty
from trialframe.operators.counts import value_counts
from trialframe.operators.ordering import add_row_numbers, get_top_rows
from trialframe.operators.skew import salted_join
from trialframe.workspace import checkpoint

# Centres that move less than this leave no subject nearer to another by more than twice as much.
CENTRE_TOLERANCE = 1e-4
MAX_ITERATIONS = 10_000
MAX_RESTARTS = 20
PROFILES_PER_PARTITION = 200_000


@dataclass(frozen=True)
class ClusteringResult:
    """The outcome of :func:`cluster_subjects`."""

    subjects: DataFrame
    """Each subject's ``n_events``, ``cluster_no`` and ``distance`` from the cluster's mean."""
    clusters: DataFrame
    """Each cluster's ``n_subjects`` and ``mean_share`` of events per body system."""


def cluster_subjects(
    ae: DataFrame, k: int, seed: int, max_iterations: int = MAX_ITERATIONS
) -> ClusteringResult:
    """Cluster the subjects' shares of events per body system; a rerun gives the same clusters.

    Subjects with equal profiles are one weighted point, which keeps them together and makes the
    common profiles free. Centres that still move after ``max_iterations`` are an error.
    """
    counts = checkpoint(
        value_counts(
            ae.where(is_non_empty("usubjid") & is_non_empty("aebodsys")),
            "usubjid",
            "aebodsys",
        )
    )
    systems = add_row_numbers(
        counts.select("aebodsys").distinct(), ["aebodsys"], "axis"
    )
    systems = systems.withColumn("axis", (col("axis") - 1).cast("int"))

    def share(entry: Column) -> Column:
        return make_struct(axis=entry.axis, share=entry.n / col("n_events"))

    subjects = checkpoint(
        salted_join(counts, systems, ["aebodsys"], "inner")
        .groupBy("usubjid")
        .agg(
            F.sum("n").alias("n_events"),
            collect_list(struct("axis", "n")).alias("entries"),
        )
        .select(
            "usubjid",
            "n_events",
            transform(sort_array("entries"), share).alias("profile"),
        )
    )
    points = checkpoint(value_counts(subjects, "profile"))
    points = checkpoint(
        _assign_clusters(points, systems.count(), k, seed, max_iterations)
    )
    means = checkpoint(_compute_centroids(points))

    # There are k clusters.
    sizes = broadcast(means.select("cluster_no", "n_subjects").distinct())
    clusters = (
        systems.withColumn("cluster_no", explode(sequence(lit(1), lit(k))))
        .join(sizes, "cluster_no")
        .join(means.drop("n_subjects"), ["cluster_no", "axis"], "left")
        .fillna(0.0, ["mean_share"])
        .select("cluster_no", "n_subjects", "aebodsys", "mean_share")
    )
    placed = salted_join(
        subjects.select("usubjid", "n_events", _point_id()),
        _compute_centroid_distances(points, means),
        ["point_id"],
        "inner",
    )
    return ClusteringResult(placed.drop("point_id"), clusters)


def _assign_clusters(
    points: DataFrame, n_axes: int, k: int, seed: int, max_iterations: int
) -> DataFrame:
    """Add ``cluster_no`` from 1 to ``k``, leaving no cluster empty."""
    n_points = points.count()
    if n_points <= k:
        return get_top_rows(points, ["profile"], k, "cluster_no")
    # The starting centres are sampled by position, so positions must follow from the data alone.
    arranged = checkpoint(
        points.repartition(1 + n_points // PROFILES_PER_PARTITION, "profile")
        .sortWithinPartitions("profile")
        .withColumn("features", _sparse_vector(col("profile"), n_axes))
    )
    k_means = KMeans(
        k=k, weightCol="n", tol=CENTRE_TOLERANCE, maxIter=max_iterations + 1
    )
    for restart in range(MAX_RESTARTS):
        model = k_means.setSeed(seed + restart).fit(arranged)
        if model.summary.numIter > max_iterations:
            raise ConvergenceError(
                f"k-means has not settled after {max_iterations} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            cluster_no = (col("prediction") + 1).alias("cluster_no")
            return model.transform(arranged).select("profile", "n", cluster_no)
    raise DataError(f"k-means left a cluster empty in each of {MAX_RESTARTS} starts")


def _sparse_vector(profile: Column, size: int) -> Column:
    """No SQL function makes a sparse vector, but the JSON reader accepts its stored form."""
    stored = make_struct(type=0, size=size, indices=profile.axis, values=profile.share)
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(make_struct(vector=stored)), schema).vector


def _point_id() -> Column:
    return md5(to_json("profile")).alias("point_id")


def _compute_centroids(points: DataFrame) -> DataFrame:
    """Each cluster's ``n_subjects``, and its ``mean_share`` on every axis where that is not 0."""
    sizes = points.groupBy("cluster_no").agg(F.sum("n").alias("n_subjects"))
    return (
        points.select("cluster_no", "n", inline("profile"))
        .join(broadcast(sizes), "cluster_no")
        .groupBy("cluster_no", "n_subjects", "axis")
        .agg((F.sum(col("n") * col("share")) / col("n_subjects")).alias("mean_share"))
    )


def _compute_centroid_distances(points: DataFrame, means: DataFrame) -> DataFrame:
    """A point is as far from its centre as the origin is, but for the axes that it has."""
    share, mean = col("share"), col("mean_share")
    from_origin = means.groupBy("cluster_no").agg(F.sum(mean**2).alias("squares"))
    entries = points.select(_point_id(), "cluster_no", "profile").select(
        "*", inline("profile")
    )
    squares = greatest(col("squares") + col("change"), lit(0.0))
    return (
        salted_join(entries.drop("profile"), means, ["cluster_no", "axis"], "inner")
        .groupBy("point_id", "cluster_no")
        .agg(F.sum((share - mean) ** 2 - mean**2).alias("change"))
        .join(broadcast(from_origin), "cluster_no")
        .select("point_id", "cluster_no", sqrt(squares).alias("distance"))
    )
