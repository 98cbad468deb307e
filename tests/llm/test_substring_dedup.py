"""Tests for passage deduplication against a brute-force sliding-window reference."""

import random

import pytest

from studyloom.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpora import (
    collect_by_id,
    documents,
    get_texts_by_id,
    make_edge_case_records,
    generate_text,
    split_words,
)
from tests.support import rows


def assert_equals_brute_force(result, texts, window):
    actual, seen = collect_by_id(result), set()
    assert set(actual) == set(texts)
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if passage in seen else ()
            )
            seen.add(passage)
        row = actual[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert {pos for span in row.spans for pos in range(*span)} == removed_positions
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_full_window_duplicates_at_every_offset_and_ignores_shorter_ones(spark):
    texts = []
    for size in (19, 20):
        for pair_index in range(13 * 13):
            passage = generate_text(f"{size} {pair_index}", size)
            for offset in divmod(pair_index, 13):
                padding = [f"{len(texts)}-{n}" for n in range(offset)]
                texts.append(" ".join([*padding, passage, *padding[: pair_index % 2]]))
    result = remove_repeated_passages(documents(spark, enumerate(texts)))
    assert_equals_brute_force(result, dict(enumerate(texts)), 20)


@pytest.mark.parametrize("window", [3, 20, 50])
def test_deduplicates_overlapping_periodic_and_self_repeating_texts(
    spark, many_partitions, window
):
    rng = random.Random(window)
    word_pool = (generate_text(0, 300) + " ha ho" * 40).split()

    def join_random_passages():
        starts = rng.choices(range(len(word_pool)), k=rng.randint(1, 4))
        return " ".join(
            word
            for start in starts
            for word in word_pool[start : start + rng.randint(5, 90)]
        )

    texts = {
        doc_id: join_random_passages() for doc_id in rng.sample(range(-500, 500), 60)
    }
    result = remove_repeated_passages(
        documents(spark, texts.items()).repartition(5), window
    )
    assert_equals_brute_force(result, texts, window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, " Start\n\na\tb c  middle\r\na b c\n")])
    assert rows(remove_repeated_passages(docs, window=3).select("doc_id", "text")) == [
        (1, "a b c"),
        (2, " Start\n\nmiddle\r\n"),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_equals_brute_force(
        remove_repeated_passages(odd_docs),
        get_texts_by_id(make_edge_case_records()),
        20,
    )
    assert remove_repeated_passages(no_docs).count() == 0
