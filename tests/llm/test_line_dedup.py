"""Tests for line deduplication and edit distance against a reference Levenshtein implementation."""

import random
from functools import cache
from itertools import product

import pytest
from pyspark.sql import functions as F

from studyloom.llm.line_dedup import LineMatchSettings, remove_repeated_lines
from studyloom.llm.lines import MAX_EDITS, within_edit_distance
from studyloom.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    collect_by_id,
    documents,
    get_texts_by_id,
    make_edge_case_records,
    generate_text,
)
from tests.support import get_executed_plan, create_df, rows

LETTERS = "abé文\U0001f600"


@cache
def distance(one, other):
    row = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        diagonal, row[0] = row[0], i
        for j, other_char in enumerate(other, 1):
            min_cost = min(row[j] + 1, row[j - 1] + 1, diagonal + (char != other_char))
            diagonal, row[j] = row[j], min_cost
    return row[-1]


def apply_random_edits(rng, text, edits):
    for _ in range(edits):
        pos = rng.choice([0, len(text), *rng.choices(range(len(text) + 1), k=5)])
        text = (
            text[:pos]
            + rng.choice(["", *LETTERS[:2], LETTERS[-1]])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_bit_parallel_edit_distance_matches_reference(spark):
    rng = random.Random(3)
    short_texts = [
        "".join(letters) for size in range(5) for letters in product("ab", repeat=size)
    ]
    base_texts = [
        "".join(rng.choices(LETTERS, k=rng.randint(1, 70))) for _ in range(600)
    ]
    pairs = [
        *product(short_texts, short_texts),
        *(
            (base, apply_random_edits(rng, base, rng.randint(0, 7)))
            for base in base_texts
        ),
    ]
    columns = F.col("one"), F.col("other")
    thresholds = range(MAX_EDITS + 1)
    match_flags = F.array(
        *(within_edit_distance(*columns, edits) for edits in thresholds)
    )
    for left, right, actual in (
        create_df(spark, pairs, "one string, other string")
        .select("*", match_flags)
        .collect()
    ):
        assert actual == [distance(left, right) <= edits for edits in thresholds], (
            left,
            right,
        )


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_fuzzy_dedup_matches_brute_force_across_length_buckets_and_blocks(spark, edits):
    rng = random.Random(4)
    base_texts = [
        "".join(rng.choices(LETTERS, k=size))
        for size in (3, 19, 20, 31, 32, 33, 47, 48)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in [*base_texts, "a" * 32]
        for _ in range(16)
    ]
    rng.shuffle(lines)

    def is_match(left, right):
        max_edits = min(edits, max(len(left), len(right)) * edits // 20)
        return (
            abs(len(left) - len(right)) <= max_edits
            and distance(left, right) <= max_edits
        )

    is_duplicate = [
        any(is_match(line, previous) for previous in lines[:i])
        for i, line in enumerate(lines)
    ]
    docs = documents(
        spark,
        [
            (start, "\n".join(lines[start : start + 4]))
            for start in range(0, len(lines), 4)
        ],
    )
    result = remove_repeated_lines(
        docs, LineMatchSettings(edits, min_length=20, block_lines=2)
    )
    assert rows(result.select("doc_id", "removed_lines")) == [
        (
            start,
            [
                line_number
                for line_number in range(4)
                if is_duplicate[start + line_number]
            ],
        )
        for start in range(0, len(lines), 4)
    ]


def test_edit_threshold_scales_with_longer_line_length(spark):
    pairs = [
        ("Yes, we are open now.", "Yes. we are open now.", True),
        ("a" * 15, "a" * 16, True),
        ("b" * 16, "b" * 15, True),
        ("c" * 15, "c" * 14 + "!", False),
        ("d" * 31, "d" * 32, True),
        ("e" * 31, "e" * 33, True),
        ("f" * 32, "f" * 30, True),
        ("g" * 31, "g" * 29 + "!!", False),
    ]
    docs = documents(
        spark, [(n, f"{left}\n{right}") for n, (left, right, _) in enumerate(pairs)]
    )
    assert rows(remove_repeated_lines(docs).select("doc_id", "removed_lines")) == [
        (n, [1] if is_duplicate else []) for n, (*_, is_duplicate) in enumerate(pairs)
    ]


def test_preserves_blank_lines_and_requires_exact_match_for_short_lines(spark):
    long_line = generate_text(1, 3000)
    docs = documents(
        spark,
        [
            (2, f"Yes.\r\n\nYet.\n {long_line[1:]}!\n\nYet."),
            (1, f"{long_line}\n\nYes."),
        ],
    )
    assert rows(remove_repeated_lines(docs)) == [
        (1, f"{long_line}\n\nYes.", 2, []),
        (2, "\nYet.\n", 4, [0, 3, 5]),
    ]


def test_keeps_first_line_of_large_near_duplicate_cluster(spark):
    docs = documents(
        spark,
        [(n, f"You are visitor number {n:04} of this fine site") for n in range(3000)],
    )
    assert set(collect_by_id(remove_repeated_lines(docs).filter("text != ''"))) == {0}


def test_deduplicates_sample_lines_without_python_udfs(spark, sample_source):
    cleaned = deduplicated_lines(spark, sample_source)
    lines = [
        line
        for row in cleaned.collect()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert (
        len(lines)
        == len(set(lines))
        == cleaned.selectExpr("sum(n_lines - n_removed)").first()[0]
    )
    assert not any(
        operator in get_executed_plan(cleaned)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_id(remove_repeated_lines(odd_docs)).items()
    }
    assert texts == get_texts_by_id(make_edge_case_records()) | {6: ""}
    assert remove_repeated_lines(no_docs).count() == 0
