"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature of each document's shingle set using universal hash functions.
2. Group documents with identical shingle sets, using the smallest id as the representative.
3. Build candidate clusters from representatives that share an LSH band and match on enough of the
   other MinHash values. This step shuffles only signatures.
4. Verify edges within each cluster on the full shingle sets, then compute connected components.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.components import connected_components
from studyloom.llm.corpus import deduplicate_by_id
from studyloom.llm.linking import BlockSize, link_similar_members
from studyloom.llm.steps import (
    checkpoint,
    checkpoint_result,
    salted_join_totals,
    split_by_id,
    exclude_ids,
)
from studyloom.llm.words import (
    Words,
    enumerate_pieces,
    map_blocks,
    mix,
    offsets,
    encode_utf8,
)

# Signatures store 16 bits of each MinHash value.
_MINHASH_DTYPE = np.dtype("<u2")
# Number of standard deviations a signature pair may fall below the threshold and still pass.
_TOLERANCE = 5
# Limit the size of temporary arrays for very long documents.
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is 3e-6 for a pair exactly at the threshold and below
    1e-8 at a Jaccard similarity of 0.8. ``block`` does not affect the results.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    seed: int = 0
    block: BlockSize = BlockSize()

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return sorted, distinct 64-bit shingle hashes per text. A short text is one shingle."""
        words = Words([text.lower() for text in texts])
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        text_idx, position = enumerate_pieces(counts)
        starts = words.first[text_idx] + position
        hashes = words.hashes(starts, starts + widths[text_idx])
        return [
            _sorted_distinct(shingles)
            for shingles in np.split(hashes, offsets(counts)[1:-1])
        ]

    def sketch(self, batch: pa.RecordBatch) -> list:
        """Return each document's id, shingle count, 128-bit shingle set digest and signature."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            0, 2**64, (2, self.bands * self.band_rows, 1), np.uint64
        )
        sets = self.shingle_sets(encode_utf8(batch["text"]))
        return [
            batch["doc_id"],
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            [
                _minhash_signature(shingles, multipliers | np.uint64(1), increments)
                for shingles in sets
            ],
        ]

    def signatures_agree(self, signatures: list[bytes]) -> np.ndarray:
        """Return a mask of pairs that share enough MinHash values to possibly meet the threshold."""
        minhashes = np.frombuffer(b"".join(signatures), _MINHASH_DTYPE).reshape(
            len(signatures), -1
        )
        n_hashes = minhashes.shape[1]
        threshold = self.min_percent / 100
        min_matches = n_hashes * threshold - _TOLERANCE * sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        return np.array(
            [
                (minhashes == row).sum(axis=1, dtype=np.uint16) >= min_matches
                for row in minhashes
            ]
        )

    def sets_agree(self, texts: list[bytes]) -> np.ndarray:
        """Return a mask of pairs whose exact Jaccard similarity meets the threshold."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets)
        return 100 * intersections >= self.min_percent * (
            sizes[:, None] + sizes - intersections
        )


def group_near_duplicates(
    docs: DataFrame, hashing: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id`` (its component's smallest id).

    Comparison ignores case for ASCII letters only. Null or empty text has no shingles and never
    matches. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    return checkpoint_result(
        docs.sparkSession, lambda: _assign_components(docs, hashing)
    )


def drop_near_duplicates(
    docs: DataFrame,
    columns: Sequence[str] = (),
    hashing: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``columns`` for the smallest id in each component."""
    duplicates = group_near_duplicates(docs, hashing).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return exclude_ids(deduplicate_by_id(docs, *columns), duplicates)


def _assign_components(docs: DataFrame, hashing: MinHashSettings) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = checkpoint(map_blocks(docs, hashing.sketch, schema))
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    exact_edges = _link_exact_duplicates(non_empty)
    clusters = _find_candidate_clusters(exclude_ids(non_empty, exact_edges), hashing)

    members = clusters.join(
        non_empty.select("doc_id", F.col("n_shingles").alias("weight")), "doc_id"
    )
    members = checkpoint(members)
    candidates, _ = split_by_id(docs, members)
    texts = candidates.select("doc_id", F.col("text").cast("binary").alias("payload"))
    verified_edges = link_similar_members(
        members, texts, hashing.sets_agree, hashing.block
    )
    components = connected_components(verified_edges.union(exact_edges))
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each document to the smallest id with the same shingle set, excluding self-loops."""
    duplicate_groups = checkpoint(
        sketches.groupBy("digest")
        .agg(F.count("*").alias("n_rows"), F.min("doc_id").alias("root"))
        .filter(F.col("n_rows") > 1)
    )
    members = salted_join_totals(
        sketches.select("doc_id", "digest"), duplicate_groups, "digest", ["doc_id"]
    )
    return checkpoint(
        members.select("doc_id", "root").filter(F.col("doc_id") != F.col("root"))
    )


def _find_candidate_clusters(
    sketches: DataFrame, hashing: MinHashSettings
) -> DataFrame:
    """Return the candidate ``group`` of each document whose signature is similar to another's."""
    band_bytes = hashing.band_rows * _MINHASH_DTYPE.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(hashing.bands - 1)))
    band_hashes = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    buckets = sketches.withColumn("band", band).select(
        F.xxhash64("band", band_hashes).alias("group"),
        "doc_id",
        F.lit(1).alias("weight"),
    )
    signatures = sketches.select("doc_id", F.col("signature").alias("payload"))
    edges = link_similar_members(
        buckets, signatures, hashing.signatures_agree, hashing.block
    )
    non_roots = connected_components(edges).toDF("doc_id", "group")
    return non_roots.union(
        non_roots.select(F.col("group").alias("doc_id"), "group").distinct()
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def _minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray, increments: np.ndarray
) -> bytes:
    """Build a signature from each hash's minimum ``(multiplier * shingle + increment) % 2**64``."""
    minhashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        hashes = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
        hashes += increments
        np.minimum(minhashes, hashes.min(axis=1), out=minhashes)
    return mix(minhashes).astype(_MINHASH_DTYPE).tobytes()


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) as an incidence matrix product."""
    set_idx = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, shingle_idx, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Shingles that occur in only one set cannot contribute to an intersection.
    is_shared = doc_freq > 1
    set_idx = set_idx[is_shared[shingle_idx]]
    column_idx = offsets(is_shared)[shingle_idx[is_shared[shingle_idx]]]
    n_columns = int(is_shared.sum())
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_batch = (column_idx >= start) & (column_idx < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_idx[in_batch], column_idx[in_batch] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
