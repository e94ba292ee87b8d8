"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never exceeds that of the input, and it converges in a polylogarithmic number of iterations even for path graphs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import join_lookup
from spokehouse.scratch import materialize

_BROADCAST_BYTES = 8 << 20


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    joined = join_lookup(edges, min_neighbours, ["low"], "left", _BROADCAST_BYTES)
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, min_neighbours, ["high"], "inner", _BROADCAST_BYTES)
    return joined.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("has_lower").alias("has_lower")
    )
    return nodes.where("has_lower AND degree > 1").isEmpty()


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node in its connected component.

    Root nodes have no row of their own.
    """
    endpoint_cols = input_edges.columns
    oriented_edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(oriented_edges.where("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
