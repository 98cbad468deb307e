"""Tests for near-duplicate grouping, linking and connected components against brute force."""

import random
from itertools import combinations

import numpy as np

from studyloom.llm.components import connected_components
from studyloom.llm.linking import BlockSize, link_similar_members
from studyloom.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    get_texts_by_id,
    make_edge_case_records,
    generate_text,
)
from tests.support import create_df, rows


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if shingles[src]
        and 100 * len(shingles[src] & shingles[dst])
        >= 75 * len(shingles[src] | shingles[dst])
    ]
    component_ids = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )


def test_grouping_matches_brute_force_near_threshold_with_small_blocks(
    spark, many_partitions
):
    rng, texts = random.Random(1), []
    for seed in range(3):
        for _ in range(50):
            words = generate_text(seed, 100).split()
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(100)] = rng.choice("xyz")
            texts.append(" ".join(words))
    chain_words = generate_text(9, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_text(10, 40)} {generate_text(100 + n, 12)}" for n in range(40)
    ]
    rng.shuffle(texts)
    expected = brute_force_near_duplicates(dict(enumerate(texts)))
    assert 40 < len({component for *_, component in expected}) < 190
    settings = MinHashSettings(block=BlockSize(members=6, weight=400))
    assert (
        rows(group_near_duplicates(documents(spark, enumerate(texts)), settings))
        == expected
    )


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    texts = [
        "a b c d e f g h",
        "A  b c d e f\nG",
        "a b c d e",
        "é x",
        "É x",
        "é X",
        "x é",
    ]
    docs = documents(spark, enumerate(texts))
    assert set(collect_by_id(drop_near_duplicates(docs))) == {0, 2, 3, 4, 6}


def test_linking_large_group_is_linear_even_if_min_id_is_unmatched(spark):
    members = spark.range(3000).selectExpr("7L AS group", "id AS doc_id", "1 AS weight")
    payloads = members.selectExpr(
        "doc_id", "binary(if(doc_id = 0, 'other', 'same')) AS payload"
    )
    n_compared = spark.sparkContext.accumulator(0)

    def compare_pairwise(block):
        assert len(block) < 200
        n_compared.add(len(block))
        return np.equal.outer(block, block)

    edges = link_similar_members(members, payloads, compare_pairwise, BlockSize(100))
    assert rows(connected_components(edges)) == [
        (doc_id, 1) for doc_id in range(2, 3000)
    ]
    assert n_compared.value < 3 * 3000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = list(zip(path, path[1:], strict=False)) + [
        (5000, leaf) for leaf in range(2000, 5000)
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(create_df(spark, edges, "one long, other long"))
    assert rows(result) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert rows(group_near_duplicates(odd_docs)) == brute_force_near_duplicates(
        get_texts_by_id(make_edge_case_records())
    )
    assert drop_near_duplicates(no_docs).count() == 0
