"""Vectorized word splitting and hashing for batches of text inside a Spark task."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyloom.session import apply_default_settings

# Array operations use tens of bytes of memory per byte of text, so process this much at a time.
BLOCK_BYTES = 1 << 21

# Odd 64-bit multipliers, one per independent hash lane.
_HASH_LANE_CONSTANTS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about ``block_bytes`` of ``column`` data."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        block_idx = offsets(sizes)[:-1] // block_bytes
        starts = np.flatnonzero(np.diff(block_idx, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's 64 MB default Arrow batch size, as batches are held off-heap and in Python."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": f"{2 * BLOCK_BYTES}b"}
    )


def release_memory() -> None:
    """Return freed memory to the OS, since Spark keeps idle workers alive during later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    columns: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each block; it must return one sequence per field in DDL ``columns``."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column):
            yield pa.record_batch(list(func(block)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_pieces(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive segment sizes, return each element's segment index and position in it."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return segment_idx, np.arange(len(segment_idx)) - offsets(sizes)[segment_idx]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


class Words:
    """Whitespace-delimited words of a batch of texts, indexed consecutively across the batch.

    Text ``t`` covers word indices ``[first[t], first[t + 1])``. Word ``w`` is
    ``data[starts[w]:ends[w]]``, and text ``t`` begins at ``data[text_starts[t]]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        # Pad the buffer so an eight-byte read from the start of any word stays in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8])
        octets = np.frombuffer(self.data, np.uint8)
        in_word = (octets != 0x20) & (octets - np.uint8(0x09) > 4)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word index of each ``width``-word window in a text."""
        text_idx, position = enumerate_pieces(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.first[text_idx] + position

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
        """Return a 64-bit rolling hash of each word span. Combine lanes 0 and 1 for 128 bits."""
        base = _HASH_LANE_CONSTANTS[lane]
        n_words = len(self.starts)
        powers = np.cumprod(np.full(n_words, base))
        inverse_powers = np.cumprod(
            np.full(n_words, pow(int(base), -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.word_hashes(lane) * powers, out=prefix_sums[1:])
        return mix((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words in any ``width``-word window repeated within the same text."""
        text_idx, starts = self.windows(width)
        keys = self.hashes(starts, starts + width) + text_idx.astype(np.uint64)
        order = np.argsort(keys)
        dup_idx = np.flatnonzero(np.diff(keys[order]) == 0)
        dup_starts = starts[order[np.concatenate([dup_idx, dup_idx + 1])]]
        return spans_to_mask(dup_starts, dup_starts + width, len(self.starts))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.first])

    def word_hashes(self, lane: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from eight-byte chunks keyed by position."""
        base = _HASH_LANE_CONSTANTS[lane]
        lengths = self.ends - self.starts
        word_idx, chunk_idx = enumerate_pieces((lengths + 7) >> 3)
        remaining = lengths[word_idx] - 8 * chunk_idx
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = (
            u64_view[self.starts[word_idx] + 8 * chunk_idx]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        chunk_hashes = mix(chunks + remaining.astype(np.uint64) * base)
        return np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0))
