"""Corpus word counts and each word's probability within its class.

The counts table has one row per distinct word, so it grows with the corpus and stays distributed.
Only frequent words are broadcast. Tasks treat all other words as unseen, and a later join with the
table corrects for their actual counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.steps import checkpoint
from studyloom.llm.words import Words, map_blocks, mix, encode_utf8

_ENTRY_DTYPE = np.dtype(
    [("row", np.int32), ("word_class", np.int32), ("log_share", np.float32)]
)


@dataclass(frozen=True)
class WordClasses:
    """Settings that map words to the model's tokens, embeddings and output classes.

    A word's shape combines its initial capitalization with a hash of its last two bytes. A word is
    frequent if its relative frequency exceeds ``1 / frequent_tokens``, so fewer than
    ``frequent_tokens`` words are broadcast. The top ``embedded_tokens`` get their own embedding and
    the top ``predicted_tokens`` their own class; all others fall back to their shape's. Each shape
    reserves probability mass for ``unseen_tokens`` out-of-vocabulary words.
    """

    endings: int = 24
    frequent_tokens: int = 1 << 20
    embedded_tokens: int = 2048
    predicted_tokens: int = 48
    unseen_tokens: int = 1 << 14

    @property
    def shapes(self) -> int:
        return 2 * self.endings

    def tokens(self, words: Words) -> np.ndarray:
        """Hash each word to a 63-bit token such that ``token % shapes`` is the word's shape."""
        octets = np.frombuffer(words.data, np.uint8)
        is_capitalized = octets[words.starts] - np.uint8(ord("A")) < 26
        suffix = (
            octets[words.ends - 2].astype(np.uint64) << np.uint64(8)
            | octets[words.ends - 1]
        )
        shape = (mix(suffix) % self.endings).astype(
            np.int64
        ) + is_capitalized * self.endings
        bucket = (words.word_hashes() % (2**63 // self.shapes)).astype(np.int64)
        return bucket * self.shapes + shape


@dataclass(frozen=True)
class Vocabulary:
    """Task-side lookup table: one unseen-word entry per shape, then one entry per frequent word."""

    frequent: np.ndarray
    entries: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's embedding row, class and in-class log-probability, and a rare flag."""
        n_shapes = len(self.entries) - len(self.frequent)
        rank = pc.index_in(tokens, pa.array(self.frequent)).fill_null(-1).to_numpy()
        return (
            self.entries.take(np.where(rank < 0, tokens % n_shapes, n_shapes + rank)),
            rank < 0,
        )


@dataclass(frozen=True)
class WordCounts:
    """The frequent-word vocabulary, smoothed class counts and rare-word table.

    ``rare`` maps each ``token`` to its log-probability ``gain`` over an unseen word.
    """

    vocabulary: Vocabulary
    class_counts: np.ndarray
    rare: DataFrame


def count_corpus_words(docs: DataFrame, classes: WordClasses) -> WordCounts:
    """Count words across all rows, treating null text as empty.

    Applies absolute discounting: one occurrence of each word is subtracted and redistributed over
    all words, including unseen ones. This stops a masked word from inflating its own score and
    gives unseen words a nonzero probability.
    """

    def count_tokens(block: pa.RecordBatch) -> list:
        return pc.value_counts(
            classes.tokens(Words(encode_utf8(block["text"])))
        ).flatten()

    block_counts = map_blocks(
        docs.select("text"), count_tokens, "token long, uses long"
    )
    counts = checkpoint(block_counts.groupBy("token").agg(F.sum("uses").alias("uses")))
    shape_stats = counts.groupBy(F.col("token") % classes.shapes).agg(
        F.count("*"), F.sum("uses")
    )
    n_distinct, n_occurrences = np.zeros((2, classes.shapes), np.int64)
    for shape, *totals in shape_stats.collect():
        n_distinct[shape], n_occurrences[shape] = totals

    is_frequent = F.col("uses") > int(n_occurrences.sum()) // classes.frequent_tokens
    frequent = counts.filter(is_frequent).toArrow()
    frequent = frequent.sort_by([("uses", "descending"), ("token", "ascending")])
    pseudocount = float(
        max(n_distinct.sum(), 1) / (n_distinct + classes.unseen_tokens).sum()
    )
    shape_counts = (
        n_occurrences - n_distinct + pseudocount * (n_distinct + classes.unseen_tokens)
    )
    gain = F.log1p((F.col("uses") - 1) / pseudocount).alias("gain")
    rare = counts.filter(~is_frequent & (F.col("uses") > 1)).select("token", gain)
    return WordCounts(
        *_build_vocabulary(frequent, shape_counts, pseudocount, classes), rare
    )


def _build_vocabulary(
    frequent: pa.Table,
    shape_counts: np.ndarray,
    pseudocount: float,
    classes: WordClasses,
) -> tuple[Vocabulary, np.ndarray]:
    """Build the vocabulary of shapes and frequent words, and the discounted count of each class."""
    n_shapes = classes.shapes
    n_classes = classes.shapes + classes.predicted_tokens
    tokens = frequent["token"].to_numpy()
    shape = np.append(np.arange(n_shapes), tokens % n_shapes)
    discounted = (
        np.append(np.zeros(n_shapes), frequent["uses"].to_numpy() - 1) + pseudocount
    )
    entry_idx = np.arange(len(shape))

    top_k = entry_idx[n_shapes:n_classes]
    class_counts = np.zeros(n_classes)
    class_counts[top_k] = discounted[top_k]
    class_counts[:n_shapes] = shape_counts - np.bincount(
        shape[top_k], discounted[top_k], n_shapes
    )

    entries = np.empty(len(entry_idx), _ENTRY_DTYPE)
    entries["row"] = np.where(
        entry_idx < n_shapes + classes.embedded_tokens, entry_idx, shape
    )
    entries["word_class"] = np.where(entry_idx < n_classes, entry_idx, shape)
    entries["log_share"] = np.log(discounted / class_counts[entries["word_class"]])
    return Vocabulary(tokens, entries), class_counts
