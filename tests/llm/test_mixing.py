"""Tests that source mixing meets each source's word budget exactly."""

from collections import Counter

import pytest

from studyloom.llm.mixing import assign_round_robin_weights, plan_mix, apply_mix_plan
from studyloom.llm.queries import source_mix
from tests.llm.corpora import (
    collect_by_id,
    documents,
    get_texts_by_id,
    make_edge_case_records,
    generate_text,
    split_words,
)
from tests.support import get_executed_plan, create_df, rows


def make_weights_df(spark, weights):
    return create_df(spark, weights.items(), "source string, weight double")


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = [None, "é", "b", "B", "", "\U0001f600", "～", "b"]
    docs = documents(spark, [(n, "", source) for n, source in enumerate(sources)])
    expected = {"": 5, "B": 2, "b": 1, "é": 5, "～": 2, "\U0001f600": 1, None: 5}
    assert dict(rows(assign_round_robin_weights(docs, (5, 2, 1)))) == expected


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # "a" is capped at 30 of the 1,000 words. Its excess raises "b" from 250 to 647, above its cap of 300.
    docs = documents(
        spark,
        [
            (1, generate_text(1, 10), "a"),
            (2, generate_text(2, 100), "b"),
            (3, generate_text(3, 890), "c"),
        ],
    )
    assert rows(plan_mix(docs, make_weights_df(spark, {"a": 5, "b": 2, "c": 1}))) == [
        (1, 10, 10, 30.0, 30),
        (2, 100, 100, 300.0, 300),
        (3, 890, 890, 670.0, 670),
    ]


def test_source_spanning_partitions_is_truncated_once_at_its_budget(
    spark, many_partitions
):
    sources = {
        n: "hot" if n % 4 else [None, "unlisted"][n // 4 % 2] for n in range(400)
    }
    docs = documents(
        spark,
        [
            (n, generate_text(n, n % 17).replace(" ", "\n ", 1), sources[n])
            for n in sources
        ],
    )
    weights = make_weights_df(spark, {"hot": 2, None: 1})
    plan = plan_mix(docs, weights)
    plan_by_id = collect_by_id(plan)
    total_words = sum(row.size for row in plan_by_id.values())
    budgets = {"hot": round(total_words * 2 / 3), None: round(total_words / 3)}

    texts = dict(docs.select("doc_id", "text").collect())
    mixed = apply_mix_plan(docs, plan, ["source"]).collect()
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(split_words(row.text))
        assert texts[row.doc_id].startswith(row.text)
    assert word_counts == budgets
    assert sum(row.text != texts[row.doc_id] for row in mixed) <= 2
    assert set(Counter(row.doc_id for row in mixed if row.source is None).values()) == {
        2,
        3,
    }
    assert rows(plan_mix(docs.repartition(7), weights)) == rows(plan)
    assert rows(plan_mix(docs, weights, seed=1)) != rows(plan)


def test_sample_mix_preserves_total_size_without_python_udfs(spark, sample_source):
    plan = source_mix(spark, sample_source)
    plan_rows = plan.collect()
    assert all(0 <= row.taken <= 3 * row.size for row in plan_rows)
    assert sum(row.taken - row.size for row in plan_rows) == pytest.approx(0, abs=10)
    assert not any(
        operator in get_executed_plan(plan)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_handles_edge_cases(odd_docs):
    plan_by_id = collect_by_id(
        plan_mix(odd_docs, assign_round_robin_weights(odd_docs, (5, 2, 1)))
    )
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in get_texts_by_id(make_edge_case_records()).items()
    }
    assert {doc_id: row.size for doc_id, row in plan_by_id.items()} == sizes
    assert sum(row.taken for row in plan_by_id.values()) == sum(sizes.values())
    assert (plan_by_id[3].target, plan_by_id[6].taken) == (0, 180)


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert (
        apply_mix_plan(
            no_docs, plan_mix(no_docs, assign_round_robin_weights(no_docs, (1,)))
        ).count()
        == 0
    )
    null_text_docs = documents(spark, [(1, None)])
    assert rows(
        plan_mix(null_text_docs, assign_round_robin_weights(null_text_docs, (1,)))
    ) == [(1, 0, 0, 0.0, 0)]
