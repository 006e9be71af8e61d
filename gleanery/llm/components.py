"""Compute the connected components of a graph from its edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gleanery.operators.skew import salted_join_groups, salted_join_lookup
from gleanery.storage import materialize, materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for an edge list of two integer columns. The component is the smallest reachable node.

    The smallest node of each component is omitted. In each iteration, a node takes its smallest lower-numbered
    neighbour as its parent, reconnects its other lower-numbered neighbours to that parent, and then points to its
    grandparent (pointer jumping). The edge count never grows, and path lengths halve until every component is a star.
    """
    edges_df = edges_df.toDF("node", "other")
    while True:
        directed_edges_df = edges_df.filter("node != other").selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS low"
        )
        parents_df = directed_edges_df.groupBy("node").agg(
            F.min("low").alias("parent"), F.max("low").alias("top"), count("*")
        )
        parents_df, parent_metrics = materialize_with_metrics(
            parents_df.toDF("node", "parent", "top", "size"),
            forks=count_if(col("top") > col("parent")),
        )
        grandparents_df = parents_df.selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        ancestors_df, jump_metrics = materialize_with_metrics(
            salted_join_lookup(
                parents_df.select("node", "parent"),
                grandparents_df,
                "parent",
                spread_by="node",
                how="left",
            ),
            nodes=count("grandparent"),
        )
        edges_df = ancestors_df.selectExpr(
            "node", "coalesce(grandparent, parent) AS other"
        )
        if not parent_metrics["forks"] and not jump_metrics["nodes"]:
            return edges_df.toDF("node", "component")
        if parent_metrics["forks"]:
            rewired_edges_df = salted_join_groups(
                directed_edges_df,
                parents_df.filter("top > parent"),
                "node",
                "size",
                spread_by="low",
            )
            edges_df = edges_df.union(
                materialize(rewired_edges_df.select("low", "parent"))
            )
