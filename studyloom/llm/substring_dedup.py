"""Corpus-wide exact substring deduplication using difference-cover anchors.

An anchor is a word n-gram whose start position, modulo a period, lies in a difference cover. For
any two positions, some shift smaller than the period puts both in the cover. Two identical windows
therefore always share an aligned anchor, even though only a few positions per period are hashed.
Repeated anchors are extended to their enclosing windows, which are compared by 128-bit hash.

Both steps are plain aggregations that return one position per hash. Even a passage found in a third
of all documents is reduced to one row per task before the shuffle, and no pairs are generated.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.corpus import deduplicate_by_id
from studyloom.llm.steps import checkpoint
from studyloom.llm.words import Words, spans_to_mask, map_blocks, encode_utf8

# Perfect difference sets by period: every residue is the difference of two of their members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would allow a longer period, but produce chance matches.
_MIN_ANCHOR_WORDS = 8

_POSITION_SCHEMA = "doc_id long, start int"
_RESULT_SCHEMA = """
    doc_id long, n_words long, n_removed long, text string,
    spans array<struct<first_word: int, end_word: int>>
"""


@dataclass(frozen=True)
class _Anchoring:
    window: int

    @property
    def period(self) -> int:
        max_period = max(self.window - _MIN_ANCHOR_WORDS + 1, 1)
        return max(period for period in DIFFERENCE_COVERS if period <= max_period)

    @property
    def width(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word index of every anchor."""
        text_idx, starts = words.windows(self.width)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        is_anchor = in_cover[(starts - words.first[text_idx]) % self.period]
        return text_idx[is_anchor], starts[is_anchor]

    def extensions(self, words: Words, is_unique: np.ndarray) -> np.ndarray:
        """Return a mask of the words that start a window containing a non-unique anchor."""
        text_idx, starts = self.anchors(words)
        text_idx = text_idx[~is_unique[starts]]
        starts = starts[~is_unique[starts]]
        min_start = np.maximum(starts - self.period + 1, words.first[text_idx])
        max_start = np.minimum(starts, words.first[text_idx + 1] - self.window)
        in_bounds = min_start <= max_start
        return spans_to_mask(
            min_start[in_bounds], max_start[in_bounds] + 1, len(is_unique)
        )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the input.

    Occurrences are ordered by ``doc_id``, then by position in the text. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the remaining ``text`` with its original whitespace, and the removed
    ``spans`` as half-open word ranges. Null text is treated as empty. Null and duplicate ids are
    handled by ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    anchoring = _Anchoring(window)

    anchors = map_blocks(
        docs, partial(_hash_anchors, anchoring), f"{_POSITION_SCHEMA}, key long"
    )
    pos_aggs = [F.min(name).alias(name) for name in ("doc_id", "start")]
    unique = (
        anchors.groupBy("key")
        .agg(F.count("*").alias("n"), *pos_aggs)
        .filter(F.col("n") == 1)
    )
    anchored = docs.join(_collect_starts_by_document(unique, "lone"), "doc_id", "left")

    # Later copies of an identical text cannot hold a window's first occurrence, so skip them.
    text_hashes = [F.xxhash64(F.lit(seed), "text") for seed in ("high", "low")]
    canonical_ids = (
        docs.groupBy(*text_hashes).agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    )
    canonical_docs = anchored.join(canonical_ids, "doc_id", "left_semi")
    schema = f"{_POSITION_SCHEMA}, high long, low long"
    windows = map_blocks(canonical_docs, partial(_hash_windows, anchoring), schema)
    earliest = windows.groupBy("high", "low").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    earliest = _collect_starts_by_document(earliest.select("first.*"), "firsts")
    return map_blocks(
        anchored.join(earliest, "doc_id", "left"),
        partial(_cut, anchoring),
        _RESULT_SCHEMA,
    )


def _collect_starts_by_document(positions: DataFrame, output_col: str) -> DataFrame:
    # Repartition first: rows are distributed by hash, so map-side lists would hold one start each.
    partitioned = positions.select("doc_id", "start").repartition("doc_id")
    return checkpoint(
        partitioned.groupBy("doc_id").agg(F.collect_list("start").alias(output_col))
    )


def _hash_anchors(anchoring: _Anchoring, block: pa.RecordBatch) -> list:
    words = Words(encode_utf8(block["text"]))
    _, starts = anchoring.anchors(words)
    return _hash_at_positions(block, words, starts, anchoring.width, lanes=1)


def _hash_windows(anchoring: _Anchoring, block: pa.RecordBatch) -> list:
    words = Words(encode_utf8(block["text"]))
    starts = np.flatnonzero(
        anchoring.extensions(words, _positions_to_mask(words, block["lone"]))
    )
    return _hash_at_positions(block, words, starts, anchoring.window, lanes=2)


def _hash_at_positions(
    block: pa.RecordBatch, words: Words, starts: np.ndarray, width: int, lanes: int
) -> list:
    text_idx = np.searchsorted(words.first, starts, side="right") - 1
    hashes = [
        words.hashes(starts, starts + width, lane).view(np.int64)
        for lane in range(lanes)
    ]
    return [block["doc_id"].take(text_idx), starts - words.first[text_idx], *hashes]


def _positions_to_mask(words: Words, starts: pa.Array) -> np.ndarray:
    """Convert per-text position lists to a mask over all words, treating null lists as empty."""
    text_idx = np.repeat(
        np.arange(len(starts)), pc.list_value_length(starts).fill_null(0)
    )
    mask = np.zeros(len(words.starts), bool)
    mask[words.first[text_idx] + starts.flatten().to_numpy()] = True
    return mask


def _cut(anchoring: _Anchoring, block: pa.RecordBatch) -> list:
    """Remove a block's duplicate windows: the candidates that are not a first occurrence."""
    words = Words(encode_utf8(block["text"]))
    is_candidate = anchoring.extensions(words, _positions_to_mask(words, block["lone"]))
    dup_starts = np.flatnonzero(
        is_candidate & ~_positions_to_mask(words, block["firsts"])
    )
    removed = spans_to_mask(
        dup_starts, dup_starts + anchoring.window, len(is_candidate)
    )
    deduped = (
        _remove_spans(words, text_idx, removed) for text_idx in range(len(block))
    )
    return [
        block["doc_id"],
        words.counts,
        words.sum_by_text(removed),
        *zip(*deduped, strict=True),
    ]


def _remove_spans(
    words: Words, text_idx: int, removed: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Drop masked spans and their trailing whitespace; return the remaining text and the spans."""
    first = words.first[text_idx]
    end = words.first[text_idx + 1]
    bounds = np.flatnonzero(
        np.diff(removed[first:end], prepend=False, append=False)
    ).tolist()
    start_byte = words.text_starts[text_idx]
    end_byte = words.text_starts[text_idx + 1] - 1
    byte_bounds = [
        words.starts[first + pos] if first + pos < end else end_byte for pos in bounds
    ]
    retained_ranges = list(pairwise([start_byte, *byte_bounds, end_byte]))[0::2]
    retained_bytes = b"".join(words.data[start:stop] for start, stop in retained_ranges)
    return retained_bytes.decode(errors="replace"), list(pairwise(bounds))[0::2]
