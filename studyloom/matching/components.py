"""Connected components: clusters of directly or transitively linked nodes."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.skew import find_keys_to_salt, salted_lookup_join
from studyloom.sources.scratch import materialize, materialize_result

# A star contracts in two passes under a fixed node order; reseeding breaks up slow chains.
_PASSES_PER_ORDER = 4


def link_within_groups(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build ``(node, peer)`` edges connecting all nodes in each group, ignoring null keys.

    Each node is linked to its group's minimum node, giving ``n - 1`` edges instead of all pairs.
    """
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("peer"), F.count("*").alias("members")
    )
    edges = salted_lookup_join(
        df, hubs.filter(F.col("members") > 1), keys, spread_by=[node_col]
    )
    return edges.select(F.col(node_col).alias("node"), "peer").filter(
        F.col("node") != F.col("peer")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a representative node.

    Each pass merges every node into its lowest-hash neighbor and rewrites the edges between the
    merged nodes. The graph never grows and is expected to contract fully in a logarithmic number of
    passes (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The
    per-pass mappings are then composed in reverse order, and only that result stays on disk.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_graph(edges))


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``; an isolated node is its own component."""
    self_labeled = df.withColumn("component", F.col(node_col))
    return _relabel(self_labeled, "component", connected_components(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings = []
    edges = materialize(_symmetrize_edges(edges))
    for iteration in itertools.count():
        mapping = _first_neighbours(edges, seed=iteration // _PASSES_PER_ORDER)
        mappings.append(mapping)
        # Edges are symmetric, so both endpoint columns have the same hot keys.
        hot_keys = find_keys_to_salt(edges, F.col("node"), mapping)
        for endpoint in ("node", "peer"):
            edges = _relabel(edges, endpoint, mapping, hot_keys)
        edges = materialize(_symmetrize_edges(edges))
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, peer = F.col("node"), F.col("peer")
    directions = F.array(
        F.struct(node, peer), F.struct(peer.alias("node"), node.alias("peer"))
    )
    return edges.filter(node != peer).select(F.inline(directions)).distinct()


def _first_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbors."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("order"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "peer")
    ]
    return edges.groupBy("node").agg(
        F.min(F.least(*hashed_endpoints))["name"].alias("component")
    )


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, hot_keys: Sequence | None = None
) -> DataFrame:
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined = salted_lookup_join(df, lookup, column, df.columns, "left", hot_keys)
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
