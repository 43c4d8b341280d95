"""Union-find over an edge list, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.tables import materialise_with_metrics
from reviewscope.operators.joins import broadcast_if_small


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` rows for the undirected graph given by ``edges (a, b)``.

    Each component is labelled with its smallest node id. That root node has no row in the output.

    Each iteration makes every node's smallest neighbour its parent, applies path halving to the resulting trees,
    and rewires all other edges to the parents of their endpoints (Liu and Tarjan, 2019). The edge count never
    grows, a chain of n nodes converges in about log2(n) iterations, and high-degree nodes are aggregated
    map-side before any shuffle.
    """
    edges = edges.withColumn("moved", F.lit(True))
    while True:
        unique_edges = edges.filter("a != b").groupBy(
            F.greatest("a", "b").alias("id"), F.least("a", "b").alias("lower")
        )
        unique_edges, metrics = materialise_with_metrics(
            unique_edges.agg(F.max("moved").alias("moved")),
            "edges",
            F.count_if("moved").alias("moved"),
        )
        if not metrics["moved"]:
            return unique_edges.select("id", F.col("lower").alias("component"))
        parents = broadcast_if_small(
            unique_edges.groupBy("id").agg(F.min("lower").alias("parent"))
        )
        edges_with_parents = unique_edges.join(parents, "id").join(
            parents.toDF("lower", "parent_of_lower"), "lower", "left"
        )
        edges = edges_with_parents.selectExpr(
            "if(lower = parent, id, parent) AS a",
            "coalesce(parent_of_lower, lower) AS b",
            "lower != parent OR parent_of_lower IS NOT NULL AS moved",
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column by joining on ``id``, defaulting to the row's own id if there is no match."""
    return df.join(broadcast_if_small(components), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
