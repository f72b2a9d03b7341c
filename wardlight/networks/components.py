"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.plans.joins import salted_lookup_join, with_group_minimum
from wardlight.plans.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    edges_with_min = salted_lookup_join(
        edges, min_neighbours, ["root"], spread_by=["node"], how="left"
    )
    return edges_with_min.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = with_group_minimum(edges, ["node"], "root", "lowest")
    return edges_with_min.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select("node", F.lit(1).alias("roots")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves get no row. Alternates the small-star and large-star operations of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), so a path of length n takes about log(n) iterations.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    current_edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _large_star(materialize(_small_star(current_edges), "links")), "links"
        )
    return current_edges
