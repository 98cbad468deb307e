"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Benchmark items and documents share the same normalisation: ASCII letters are lowercased, and ASCII
punctuation and whitespace collapse to single spaces. The automaton holds every word n-gram of every
item, so one scan of a document covers all of its items and no text is shuffled. Matches are mapped
back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.llm.corpus import deduplicate_by_id
from studyloom.llm.steps import checkpoint, exclude_ids
from studyloom.llm.words import map_blocks, encode_utf8

# An automaton uses about 400 bytes of Python worker memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 1 << 20

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else 0x20 for code in range(256)
).lower()
_HITS_SCHEMA = """
    doc_id long, n_words long, item_ids array<string>,
    spans array<struct<first_word: int, end_word: int, start: int, end: int>>
"""

Span = tuple[int, int, int, int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find word n-grams from the benchmark's ``fields`` in each document.

    A field with fewer than ``ngram_size`` words must match in full.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` as sorted strings, and the matched
    ``spans`` as half-open word and code point ranges in the original text. A null text or field is
    treated as empty. Items with a null ``item_id`` still match but are omitted from ``item_ids``,
    and duplicate item ids are listed once. Null and duplicate document ids are handled by
    ``deduplicate_by_id``.

    The benchmark's size is checked before it is broadcast. If it exceeds ``automaton_text_bytes``,
    it is split into shards of about that size and the corpus is scanned once per shard.
    """
    docs = deduplicate_by_id(docs)
    texts = F.explode(F.array(*fields)).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), texts)
    items = items.filter(F.length("text") > 0).distinct()
    total_bytes = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = ceil(total_bytes / automaton_text_bytes)
    if n_shards <= 1:
        hits = _scan(docs, items, ngram_size)
    else:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        scans = [
            checkpoint(_scan(docs, items.filter(shard_id == i), ngram_size))
            for i in range(n_shards)
        ]
        hits = _merge_scans(reduce(DataFrame.union, scans))
    span_lengths = F.transform(
        "spans", lambda span: span["end_word"] - span["first_word"]
    )
    n_hit = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans")


def drop_contaminated(
    docs: DataFrame, hits: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``columns`` for documents with no benchmark matches."""
    contaminated_ids = checkpoint(hits.filter(F.col("n_hit") > 0).select("doc_id"))
    return exclude_ids(deduplicate_by_id(docs, *columns), contaminated_ids)


def _scan(docs: DataFrame, items: DataFrame, ngram_size: int) -> DataFrame:
    rows = items.select("item_id", F.col("text").cast("binary")).collect()
    automaton = docs.sparkSession.sparkContext.broadcast(
        _build_automaton(rows, ngram_size)
    )

    def scan_batch(block: pa.RecordBatch) -> list:
        matches = (
            _find_matches(automaton.value, text) for text in encode_utf8(block["text"])
        )
        return [block["doc_id"], *zip(*matches, strict=True)]

    return map_blocks(docs, scan_batch, _HITS_SCHEMA)


def _merge_scans(scans: DataFrame) -> DataFrame:
    hits_by_doc = scans.groupBy("doc_id", "n_words").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
    )

    def merge_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended = last.withField("end_word", span["end_word"]).withField(
            "end", span["end"]
        )
        is_disjoint = last.isNull() | (span["first_word"] > last["end_word"])
        return (
            F.when(is_disjoint, F.array_append(merged, span))
            .when(span["end_word"] <= last["end_word"], merged)
            .otherwise(F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended))
        )

    return hits_by_doc.withColumn(
        "spans", F.aggregate("spans", F.slice("spans", 1, 0), merge_span)
    )


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join and pad with spaces so matches align to word boundaries, using one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Iterable[tuple], ngram_size: int
) -> ahocorasick.Automaton | None:
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = _normalize_words(bytes(text))
        length = min(ngram_size, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            ids_by_ngram[
                _join_and_pad_words(words[start : start + length]), length
            ].add(item_id)
    if not ids_by_ngram:
        return None
    automaton = ahocorasick.Automaton()
    for (pattern, length), item_ids in ids_by_ngram.items():
        automaton.add_word(pattern, (length, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton | None, text: bytes
) -> tuple[int, list, list[Span]]:
    """Return the word count, matching item ids and matched spans for a text."""
    words = _normalize_words(text)
    matches = list(automaton.iter(_join_and_pad_words(words))) if automaton else []
    if not matches:
        return len(words), [], []
    # A match ends on the space that follows its last word.
    space_offsets = accumulate(len(word) + 1 for word in words)
    words_before = {offset: count for count, offset in enumerate(space_offsets, 1)}
    intervals = _merge_intervals(
        (words_before[pos] - length, words_before[pos]) for pos, (length, _) in matches
    )
    word_offsets = [
        word.span() for word in _WORD.finditer(text.decode(errors="replace"))
    ]
    spans = [
        (start, end, word_offsets[start][0], word_offsets[end - 1][1])
        for start, end in intervals
    ]
    return (
        len(words),
        sorted(set().union(*{item_ids for _, (_, item_ids) in matches})),
        spans,
    )


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
