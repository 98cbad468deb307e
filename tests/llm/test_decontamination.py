"""Tests for benchmark contamination detection. All questions and answers are synthetic."""

import pytest

from studyloom.llm.corpus import read_table
from studyloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    collect_by_id,
    documents,
    get_texts_by_id,
    make_edge_case_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

ITEM_SCHEMA = "item_id long, text string"


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [
        (9, "Which river flows by Zürich?", "The Limmat"),
        (10, "By Zürich lake", None),
    ]
    benchmark = create_df(spark, items, "item_id long, question string, answer string")
    text = "文\U0001f600 -- WHICH river,\nflows by Zürich lake? Not the Limmats; the_limmat!"
    docs = documents(spark, [(1, text), (2, "which river flows BY ZÜRICH")])
    hits = collect_by_id(find_contamination(docs, benchmark, ["question", "answer"]))
    matched_texts = [text[span.start : span.end] for span in hits[1].spans]
    assert matched_texts == ["WHICH river,\nflows by Zürich lake", "the_limmat"]
    assert hits[1][1:4] == (12, 8, ["10", "9"])
    assert hits[2][1:] == (5, 0, [], [])


def test_long_item_requires_ten_word_overlap(spark):
    words = generate_text(1, 30).split()
    docs = documents(
        spark,
        [
            (overlap, " ".join(["x", *words[7 : 7 + overlap], "y"]))
            for overlap in (9, 10, 15)
        ],
    )
    hits = find_contamination(
        docs, create_df(spark, [(1, " ".join(words))], ITEM_SCHEMA)
    )
    assert {doc_id: row.n_hit for doc_id, row in collect_by_id(hits).items()} == {
        9: 0,
        10: 10,
        15: 15,
    }
    assert set(collect_by_id(drop_contaminated(docs, hits))) == {9}


def test_hits_are_unchanged_when_benchmark_exceeds_automaton_size_limit(
    spark, sample_source
):
    docs = read_table(spark, sample_source, "documents")
    words = max(docs.take(20), key=lambda row: len(row.text)).text.split()
    items = [
        (start, " ".join(words[start : start + start % 23]))
        for start in range(0, 200, 7)
    ]
    benchmark = create_df(spark, items, ITEM_SCHEMA)
    expected_hits = collect_by_id(find_contamination(docs, benchmark))
    assert (
        collect_by_id(find_contamination(docs, benchmark, automaton_text_bytes=600))
        == expected_hits
    )
    assert any(len(row.spans) > 1 for row in expected_hits.values())


@pytest.mark.parametrize(
    ("items", "expected"),
    [
        ([], {}),
        ([(1, None), (2, ""), (3, "?!")], {}),
        (
            [(None, "Word"), (7, generate_text(5, 12)), (7, generate_text(5, 12))],
            {4: (1, []), 5: (12, ["7"]), 6: (12, ["7"])},
        ),
    ],
)
def test_handles_edge_case_documents_and_items(
    spark, odd_docs, no_docs, items, expected
):
    benchmark = with_conflicting_columns(create_df(spark, items, ITEM_SCHEMA))
    hits = collect_by_id(find_contamination(odd_docs, benchmark))
    assert set(hits) == set(get_texts_by_id(make_edge_case_records()))
    assert {
        doc_id: (row.n_hit, row.item_ids) for doc_id, row in hits.items() if row.spans
    } == expected
    assert find_contamination(no_docs, benchmark).count() == 0
