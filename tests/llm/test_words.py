"""Tests that the word scanner matches bytes.split() and its hashes reflect word equality."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studyloom.llm.corpus import deduplicate_by_id
from studyloom.llm.steps import exclude_ids
from studyloom.llm.words import Words, blocks
from tests.llm.corpora import get_texts_by_id, make_edge_case_records
from tests.support import get_executed_plan, create_df, rows

TEXTS = st.lists(
    st.text("ab\x00é \t\n\x0b\x1c\u00a0", max_size=40).map(str.encode), max_size=6
)


@given(TEXTS, st.integers(1, 3), st.integers(0, 1))
def test_window_hashes_match_iff_words_are_equal(texts, width, lane):
    words = Words(texts)
    tokenized = [text.split() for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    windows = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    _, starts = words.windows(width)
    hashes = words.hashes(starts, starts + width, lane).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_hash_is_independent_of_other_texts_in_block():
    single = Words([b"one  two"])
    batched = Words([b"x" * 99, b"one\ntwo"])
    assert single.hashes(np.array([0]), np.array([2])) == batched.hashes(
        np.array([1]), np.array([3])
    )


def test_blocks_preserve_row_boundaries_and_order():
    texts = ["a" * 6, None, "b" * 25, "", "c" * 3, "d" * 3]
    result = list(blocks([pa.record_batch({"text": texts})], block_bytes=10))
    assert [block["text"].to_pylist() for block in result] == [texts[:3], texts[3:]]


def test_deduplicate_by_id_drops_null_ids_and_keeps_min_text(odd_docs):
    assert rows(deduplicate_by_id(odd_docs)) == list(
        get_texts_by_id(make_edge_case_records()).items()
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_excludes_ids_with_or_without_broadcast_bitmaps(spark, set_conf, threshold):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": threshold})
    ids = [-(2**63), *range(-130, 130), 2**63 - 1]
    excluded = create_df(spark, zip(ids[::3] * 2), "doc_id long")
    remaining = exclude_ids(create_df(spark, zip(ids), "doc_id long"), excluded)
    assert rows(remaining) == sorted(zip(set(ids) - set(ids[::3])))
    assert ("hashpartitioning" in get_executed_plan(remaining)) == (threshold == "-1")
