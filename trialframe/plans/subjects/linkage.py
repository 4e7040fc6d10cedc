"""Record linkage of enrolments that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from trialframe.operators.components import connected_components
from trialframe.operators.skew import find_hot_keys, salted_join, repartition_by_keys

EARLIER_ID_QUALIFIER = "PREVSUBJ"


def link_persons(dm: DataFrame, suppdm: DataFrame) -> DataFrame:
    """Group subject ids into persons by finding the connected components of previous-id links.

    ``person_id`` is the smallest id in the component. Links from or to an unknown id are ignored.
    """
    # Ids compress so well that millions of them look small enough to broadcast to every task.
    ids = repartition_by_keys(
        dm.select("usubjid").dropna(), "usubjid", n_rows=dm.count()
    )
    known_ids = ids.distinct().hint("merge")
    raw_edges = suppdm.where(
        (col("rdomain") == "DM") & (col("qnam") == EARLIER_ID_QUALIFIER)
    ).select("usubjid", "qval")
    edges = raw_edges.distinct()
    for id_col in raw_edges.columns:
        hot_keys = find_hot_keys(raw_edges, [id_col])
        edges = salted_join(
            edges, known_ids.toDF(id_col), [id_col], "left_semi", hot_keys
        )

    non_root_nodes = connected_components(edges, "usubjid", "qval")
    roots = non_root_nodes.groupBy("root").agg((count("*") + 1).alias("n_enrolments"))
    components = salted_join(non_root_nodes, roots, ["root"]).unionByName(
        roots.withColumn("node", col("root"))
    )
    return known_ids.join(
        components.withColumnRenamed("node", "usubjid"), "usubjid", "left"
    ).select(
        "usubjid",
        coalesce("root", "usubjid").alias("person_id"),
        coalesce("n_enrolments", lit(1)).alias("n_enrolments"),
    )
