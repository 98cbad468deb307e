"""Link similar members within groups of any size, without materialising all pairs.

Each group is partitioned into blocks of bounded size. A task compares all members of a block and
emits only a spanning forest. A small sample of pivots (``panel``) is replicated to every block, and
all blocks select the same leader from it. This resolves a large near-duplicate cluster in linear
time. Members that a block cannot connect to the leader are flagged as unresolved (``stray``) and
then compared against every block in their group, so no link is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.llm.steps import checkpoint, salted_join_totals
from studyloom.llm.words import blocks

SimilarityFunction = Callable[[list[bytes]], np.ndarray]

_TILE_KEY = ["group", "block", "visit"]
_ROWS_PER_BATCH = 10_000
# Sample about one pivot for this many members of a block.
_MEMBERS_PER_PIVOT = 16
_FOREST_SCHEMA = "group long, doc_id long, root long, stray boolean"


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on a block's member count and total ``weight``."""

    members: int = 512
    weight: int = 500_000

    def totals(self) -> list[Column]:
        """Return aggregate expressions for a group's row count and required number of blocks."""
        blocks_needed = F.greatest(
            F.count("*") / self.members, F.sum("weight") / self.weight
        )
        return [F.count("*").alias("n_rows"), F.ceil(blocks_needed).alias("n_blocks")]


def link_similar_members(
    members: DataFrame,
    payloads: DataFrame,
    similarity_fn: SimilarityFunction,
    block_size: BlockSize,
) -> DataFrame:
    """Return edges (``doc_id``, ``root``) spanning the components of each group's similarity graph.

    ``members`` has ``group``, ``doc_id`` and ``weight``; ``payloads`` has ``doc_id`` and a binary
    ``payload``. ``similarity_fn`` maps a list of payloads to a symmetric boolean adjacency matrix.
    """
    checksum = F.bit_xor(F.xxhash64("doc_id")).alias("checksum")
    # Deduplicate groups with identical members so they are processed only once.
    groups = checkpoint(
        members.groupBy("group")
        .agg(*block_size.totals(), F.min("doc_id").alias("least"), checksum)
        .filter(F.col("n_rows") > 1)
        .groupBy("n_rows", "n_blocks", "least", "checksum")
        .agg(F.min("group").alias("group"))
    )
    enriched_members = checkpoint(
        salted_join_totals(members, groups, "group", ["doc_id"])
        .join(payloads, "doc_id")
        .select("group", "doc_id", "weight", "least", "n_blocks", "payload")
    )
    assigned_block = _hash_bucket("n_blocks")
    all_blocks = _all_buckets("n_blocks")
    is_split = F.col("n_blocks") > 1
    is_sampled = (
        F.xxhash64("group", "doc_id") % (_MEMBERS_PER_PIVOT * F.col("n_blocks")) == 0
    )
    target_blocks = F.when(F.col("panel"), all_blocks).otherwise(
        F.array(assigned_block)
    )
    initial_tiles = (
        enriched_members.withColumn(
            "panel", is_split & (is_sampled | (F.col("doc_id") == F.col("least")))
        )
        .withColumn("block", F.explode(target_blocks))
        .withColumn("visit", F.lit(0))
    )
    forests = checkpoint(_build_spanning_forests(initial_tiles, similarity_fn))
    edges = forests.select("doc_id", "root")
    unresolved_ids = forests.filter("stray")
    if unresolved_ids.count() == 0:
        return edges

    split_members = enriched_members.filter(is_split).withColumn("panel", F.lit(False))
    unresolved = checkpoint(
        split_members.join(unresolved_ids, ["group", "doc_id"], "left_semi")
    )
    unresolved_totals = unresolved.groupBy("group").agg(*block_size.totals())
    probe_totals = checkpoint(unresolved_totals.withColumnRenamed("n_blocks", "visits"))
    targets = salted_join_totals(
        split_members, probe_totals, "group", ["doc_id"]
    ).withColumn("block", assigned_block)
    probes = salted_join_totals(
        unresolved, probe_totals, "group", ["doc_id"]
    ).withColumn("visit", _hash_bucket("visits"))
    tiles = targets.withColumn("visit", F.explode(_all_buckets("visits"))).unionByName(
        probes.withColumn("block", F.explode(all_blocks))
    )
    return edges.union(
        _build_spanning_forests(tiles, similarity_fn).select("doc_id", "root")
    )


def _hash_bucket(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group"), count)


def _all_buckets(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _build_spanning_forests(
    tiles: DataFrame, similarity_fn: SimilarityFunction
) -> DataFrame:
    """Within each tile, link every member to the smallest ``doc_id`` in its connected component."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for block in blocks(batches, "payload") for row in block.to_pylist()
        )
        edges = []
        for (group, *_), tile in groupby(
            rows, lambda row: [row[name] for name in _TILE_KEY]
        ):
            edges += [
                (group, *edge) for edge in _build_tile_forest(tile, similarity_fn)
            ]
            if len(edges) >= _ROWS_PER_BATCH:
                yield _to_record_batch(edges)
                edges = []
        yield _to_record_batch(edges)

    partitioned = tiles.select(*_TILE_KEY, "doc_id", "panel", "payload").repartition(
        *_TILE_KEY
    )
    return partitioned.sortWithinPartitions(*_TILE_KEY).mapInArrow(
        link_partition, _FOREST_SCHEMA
    )


def _build_tile_forest(
    tile: Iterator[dict], similarity_fn: SimilarityFunction
) -> list[tuple[int, int, bool]]:
    """Return ``(doc_id, root, stray)`` for each non-root or unresolved member of a tile.

    A member is unresolved if it is not connected to the leader; a tile without pivots has no such
    members. The leader is the pivot similar to the most other pivots, which avoids picking an outlier.
    """
    members = {row["doc_id"]: row for row in tile}
    ids = sorted(members)
    adjacency = similarity_fn([members[doc_id]["payload"] for doc_id in ids])
    np.fill_diagonal(adjacency, True)
    roots, is_unresolved = _find_component_roots(adjacency), np.zeros(len(ids), bool)
    if pivots := [i for i, doc_id in enumerate(ids) if members[doc_id]["panel"]]:
        leader = pivots[adjacency[np.ix_(pivots, pivots)].sum(axis=1).argmax()]
        is_unresolved = roots != roots[leader]
    output_indices = np.flatnonzero(is_unresolved | (roots != np.arange(len(ids))))
    return [(ids[i], ids[roots[i]], is_unresolved[i]) for i in output_indices]


def _to_record_batch(edges: list[tuple]) -> pa.RecordBatch:
    *id_columns, unresolved_flags = np.array(edges, np.int64).reshape(-1, 4).T
    return pa.record_batch(
        [*id_columns, unresolved_flags > 0], names=["group", "doc_id", "root", "stray"]
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
