"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.llm.frames import saved


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a ``(node, other)`` edge list to its ``root``, the smallest node in its component.

    Roots are omitted from the output. Each iteration links a node's smaller neighbours to the smallest of
    them, then applies pointer jumping to halve path lengths. Adjacency lists are never collected: a
    high-degree node is only used as the key of a min aggregation or of a join that Spark can split on skew.
    """
    edges = edge_list.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    while not _has_converged(edges):
        min_neighbours = saved(edges.groupBy("node").agg(F.min("root").alias("lowest")))
        relinked = edges.join(min_neighbours, "node").select(
            F.when(F.col("root") == F.col("lowest"), F.col("node"))
            .otherwise(F.col("root"))
            .alias("node"),
            F.col("lowest").alias("root"),
        )
        next_hops = relinked.join(
            min_neighbours.withColumnRenamed("node", "root"), "root", "left"
        )
        edges = saved(
            next_hops.select(
                "node", F.coalesce("lowest", "root").alias("root")
            ).distinct()
        )
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star graph, i.e. each source node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()
