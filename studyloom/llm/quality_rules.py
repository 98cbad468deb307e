"""Rule-based quality filtering using per-document metrics and per-host boilerplate line detection.

Texts are scanned once to compute metrics and line hashes. Only the hashes are shuffled.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.corpus import deduplicate_by_id
from studyloom.llm.lines import remove_lines
from studyloom.llm.steps import checkpoint, salted_join_totals, split_by_id
from studyloom.llm.words import Words, map_blocks, encode_utf8

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_BYTES = string.whitespace.encode()
# Lines are normalized by lowercasing and keeping only ASCII letters and non-ASCII characters.
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())

_METRICS_SCHEMA = """
    doc_id long, host long, text_hash long, n_words long, n_repeat_words long, word_chars long,
    n_symbols long, n_dup_lines long, lines array<struct<line_no: int, line: long, line_words: int>>
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document checks, boilerplate detection and the text remaining after cleanup.

    A line is boilerplate if its document frequency within a host exceeds both
    ``max_line_documents`` and ``max_line_share``. A phrase (a line of at least ``min_phrase_words``
    words) is boilerplate above ``max_phrase_documents``, regardless of its share. Exact duplicates
    count as one document, since they are handled by deduplication, which keeps one copy.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_removed_percent: int = 50
    min_phrase_words: int = 3
    max_phrase_documents: int = 100


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, boilerplate lines and a ``kept`` flag for each document.

    ``base_failed`` flags text that is too short or too repetitive before cleanup. A document is
    also rejected if dropping its ``removed_lines`` (0-based) leaves it too short or removes too
    many words. Null or empty text has no words and fails. Documents with a null host are grouped
    as one host. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    texts = deduplicate_by_id(docs, host).select(
        "doc_id",
        F.xxhash64(host).alias("host"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    metrics = checkpoint(
        map_blocks(
            texts, partial(_compute_batch_metrics, limits=limits), _METRICS_SCHEMA
        )
    )
    removals = (
        _find_boilerplate_lines(metrics, limits)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
            F.sum("line_words").alias("n_removed_words"),
        )
    )
    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed > limits.max_removed_percent * n_words
    failed_after_cleanup = (
        n_words - n_removed < limits.min_words
    ) | exceeds_removal_limit
    return metrics.join(removals, "doc_id", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~failed_after_cleanup).alias("kept"),
        n_removed.alias("n_removed_words"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )


def apply_quality_filter(
    docs: DataFrame, quality_results: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``columns`` of passing documents, without boilerplate lines."""
    unique_docs = deduplicate_by_id(docs, *columns)
    changes = quality_results.filter(~F.col("kept") | (F.size("removed_lines") > 0))
    change = F.struct("kept", "removed_lines").alias("_change")
    changes = checkpoint(changes.select("doc_id", change))
    affected_docs, unchanged_docs = split_by_id(unique_docs, changes)
    passing_docs = affected_docs.join(changes, "doc_id", "left").filter(
        F.coalesce("_change.kept", F.lit(True))
    )
    cleaned_text = remove_lines(F.col("text"), F.col("_change.removed_lines"))
    return (
        passing_docs.withColumn("text", cleaned_text)
        .select(*unique_docs.columns)
        .union(unchanged_docs)
    )


def _find_boilerplate_lines(metrics: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return occurrences of lines above the frequency thresholds. Line hashes include the host."""
    lines = metrics.select("doc_id", "host", "text_hash", F.inline("lines"))
    host_counts = metrics.groupBy("host").agg(
        F.count_distinct("text_hash").alias("n_rows")
    )
    doc_freq = F.col("documents")
    candidate_lines = (
        lines.groupBy("host", "line")
        .agg(
            F.count_distinct("text_hash").alias("documents"),
            F.count("*").alias("occurrences"),
        )
        .filter(doc_freq > min(limits.max_line_documents, limits.max_phrase_documents))
    )
    threshold = F.greatest(
        F.lit(limits.max_line_documents), limits.max_line_share * F.col("n_rows")
    )
    frequent_lines = (
        salted_join_totals(candidate_lines, checkpoint(host_counts), "host", ["line"])
        .withColumn("at_any_length", doc_freq > threshold)
        .filter(F.col("at_any_length") | (doc_freq > limits.max_phrase_documents))
        .select("line", "at_any_length", F.col("occurrences").alias("n_rows"))
    )
    matches = salted_join_totals(lines, checkpoint(frequent_lines), "line", ["doc_id"])
    return matches.filter(
        F.col("at_any_length") | (F.col("line_words") >= limits.min_phrase_words)
    )


def _compute_batch_metrics(block: pa.RecordBatch, limits: QualityThresholds) -> list:
    texts = encode_utf8(block["text"])
    words = Words(texts)
    repeat_counts = words.sum_by_text(words.in_repeated_window(limits.repeat_window))
    text_metrics = map(_compute_text_metrics, texts, block["host"].to_pylist())
    key_columns = [block["doc_id"], block["host"], block["text_hash"]]
    return [*key_columns, words.counts, repeat_counts, *zip(*text_metrics, strict=True)]


def _compute_text_metrics(text: bytes, host: int) -> tuple:
    lines = text.split(b"\n")
    non_blank_lines = [line for line in lines if line.strip()]
    line_records = [
        (
            line_no,
            xxhash.xxh3_64_intdigest(normalized, host % 2**64) - 2**63,
            len(line.split()),
        )
        for line_no, line in enumerate(lines)
        if (normalized := line.translate(None, _NON_LETTER_BYTES).lower())
    ]
    word_chars = len(text.translate(None, _WHITESPACE_BYTES).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        word_chars,
        n_symbols,
        len(non_blank_lines) - len(set(non_blank_lines)),
        line_records,
    )
