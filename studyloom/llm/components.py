"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.steps import checkpoint
from studyloom.operators.skew import salted_lookup_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to the minimum id in its connected component.

    The minimum id becomes the ``component_id`` and has no row of its own. Neither step adds edges,
    so work per step stays linear in the edge count. Each is checkpointed to survive executor loss.
    """
    endpoints = [
        F.greatest(*pairs_df.columns).alias("high"),
        F.least(*pairs_df.columns).alias("low"),
    ]
    edges = checkpoint(
        pairs_df.select(*endpoints).filter(F.col("high") != F.col("low")).distinct()
    )
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        edges = checkpoint(next(steps)(edges).distinct())
    return edges.toDF("doc_id", "component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_lookup_join(
        edges, _min_neighbours(edges, "low"), "low", ["high"], "left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = salted_lookup_join(
        edges, _min_neighbours(edges, "high"), "high", ["low"]
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(new_high.alias("high"), F.col("least").alias("low"))


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("leaf"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("leaf") == 1) & (F.col("edges") > 1)).count() == 0
