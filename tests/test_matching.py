"""Tests for clustering against brute-force results, and for institution entity resolution."""

import itertools
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from studyloom.matching.components import connected_components
from studyloom.matching.institutions import (
    institution_name_clusters,
    resolve_institutions,
)
from studyloom.matching.spelling import group_within_one_edit
from studyloom.sources.scratch import scratch_folder
from studyloom.sources.tables import read_input
from tests.support import create_df, rows, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


def group_members(records):
    """Group by all fields except the first and return each group's set of first-field values."""
    groups = defaultdict(set)
    for member, *group_key in records:
        groups[tuple(group_key)].add(member)
    return {frozenset(group) for group in groups.values()}


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    edges = [*chain, *star, *random_edges, *random_edges, (5, 5)]
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = rows(connected_components(create_df(spark, edges, "node int, peer int")))
    assert len(actual) == len(component_by_node)
    assert group_members(actual) == set(component_by_node.values())


def test_connected_components_cleans_up_intermediate_files(spark):
    scratch_root = Path(urlparse(scratch_folder(spark)).path).parent
    existing_markers = set(scratch_root.rglob("_SUCCESS"))
    result_df = connected_components(
        create_df(spark, [(1, 2), (2, 3), (7, 8)], "node int, peer int")
    )
    assert len(set(scratch_root.rglob("_SUCCESS")) - existing_markers) == 1
    assert group_members(rows(result_df)) == {frozenset({1, 2, 3}), frozenset({7, 8})}


def test_groups_contain_exactly_the_pairs_at_edit_distance_one(spark):
    rng = random.Random(6)
    alphabet = "ab é\U0001f600"
    texts = {
        "".join(word)
        for size in range(5)
        for word in itertools.product("ab", repeat=size)
    }
    for length in (7, 8, 9, 15, 16, 17, 63, 64, 65, 200):
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(25):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 2) :]
            )
            texts.add(text)
    df = create_df(spark, [(text, text) for text in texts], "id string, text string")
    groups = group_members(rows(group_within_one_edit(df, "id", "text")))
    matched_pairs = {
        pair for group in groups for pair in itertools.combinations(sorted(group), 2)
    }
    all_pairs = itertools.combinations(sorted(texts), 2)
    assert matched_pairs == {pair for pair in all_pairs if is_one_edit_apart(*pair)}


def test_long_names_are_compared_without_truncation(spark):
    long_name = "".join(random.Random(7).choices("abcdef ", k=100_000))
    variants = [
        long_name,
        long_name[:-1] + "X",
        long_name[:70_001] + long_name[70_002:],
    ]
    repetitive_names = ["A" * 20_000, "A" * 20_001]
    non_match = long_name[:-3] + "YYY"
    profiles_df = create_df(
        spark,
        [(name,) for name in [*variants, *repetitive_names, non_match]],
        "institution string",
    )
    clusters_df = institution_name_clusters(profiles_df).select(
        "institution", "canonical_name"
    )
    assert group_members(rows(clusters_df)) == {
        frozenset(variants),
        frozenset(repetitive_names),
        frozenset([non_match]),
    }


def test_resolves_answers_to_expected_institutions(spark):
    # The institution names are fictional.
    university = "UNIVERSITY OF VELDRA"
    school = "ST ORINS SCHOOL"
    expected = {
        "University of Veldra": (9, university, "name"),
        " univ. of  veldra\t": (1, university, "name"),
        "Universty of Veldra": (1, university, "typo"),
        "U.o.V.": (2, university, "initials"),
        "University of Vosk": (1, "UNIVERSITY OF VOSK", "name"),
        "St. Orin's School": (2, school, "name"),
        "Saint Orins School": (1, school, "name"),
        "Well. " * 500
        + "I study at St. Orin's School, evenings only.": (1, school, "mention"),
        "I'm at Univ. of Veldra": (1, university, "mention"),
        "I am not studying anywhere at all just at the moment": (1, None, "unresolved"),
        "Tarn College": (1, "TARN COLLEGE", "name"),
        "Tessik College": (1, "TESSIK COLLEGE", "name"),
        "TC": (1, None, "ambiguous"),
        "n/a": (1, None, "no answer"),
        "...": (1, None, "no answer"),
    }
    records = [
        (answer,) for answer, (count, _, _) in expected.items() for _ in range(count)
    ]
    resolved_rows = rows(
        resolve_institutions(
            create_df(spark, [*records, (None,)], "institution string")
        )
    )
    assert {
        answer: tuple(resolution) for answer, *resolution, _ in resolved_rows
    } == expected
    assert [row[-1] for row in resolved_rows if row[0] == "U.o.V."] == [
        pytest.approx(11 / 12)
    ]


def resolve_entity_mapping(spark, answer_counts):
    records = [
        (answer,) for answer, count in answer_counts.items() for _ in range(count)
    ]
    resolved_df = resolve_institutions(create_df(spark, records, "institution string"))
    return dict(rows(resolved_df.select("institution", "entity")))


def test_long_numbered_and_nested_names_stay_distinct_and_match_in_free_text(spark):
    # The institution names are fictional.
    long_name = "The Royal Tarn College of Arts and Applied Sciences"
    name_counts = {
        long_name: 30,
        "Veldra State University of Science and Technology North Campus": 50,
        "State University": 1,
        "I K Orin Technical University": 20,
        "University of Vosk": 2,
        "University of Vosk at Veldra": 1,
        "Secondary School No 12": 9,
        "Secondary School No 13": 1,
        "Tessik Lyceum": 9,
        "Tessik Lyceum I": 1,
        "Tessik Lyceum II": 5,
        "Tarn Institute of Technology": 3,
        "Veldra": 1,
    }
    expected_matches = {
        "Student at University of Vosk": "University of Vosk",
        f"Evening classes at {long_name}": long_name,
        f"I take evening classes at {long_name} as my hobby": long_name,
        "Secondary Schol No 13": "Secondary School No 13",
        "TIT": "Tarn Institute of Technology",
        "TIoT": "Tarn Institute of Technology",
        "I study at TIoT": "Tarn Institute of Technology",
        "I study at Veldra": "Veldra",
    }
    non_matches = [
        "asdf",
        "xxxx",
        "123",
        "University",
        "Student",
        "I study at Nowhere College",
    ]
    entity_map = resolve_entity_mapping(
        spark, {**name_counts, **dict.fromkeys([*expected_matches, *non_matches], 3)}
    )
    assert len({entity_map[name] for name in name_counts} - {None}) == len(name_counts)
    assert {answer: entity_map[answer] for answer in expected_matches} == {
        answer: entity_map[name] for answer, name in expected_matches.items()
    }
    assert {entity_map[answer] for answer in non_matches} == {None}


def test_resolves_generated_answers_with_high_precision_and_recall(spark):
    # The institution names are fictional.
    rng = random.Random(9)
    syllables = "ka lo mir ne su tar vel dor bin os qua".split()
    templates = [
        "{} College",
        "University of {}",
        "{} Institute of Technology",
        "School No {n} {}",
    ]
    templates.append("The Royal {} Academy of Arts and Applied Sciences South Campus")
    ground_truth, answer_counts = {}, Counter()
    for i in range(200):
        place = "".join(rng.choices(syllables, k=5)).title()
        name = templates[i % len(templates)].format(place, n=i)
        pos = name.index(place) + rng.randrange(len(place))
        variants = [
            name.upper(),
            name.replace("University", "Univ.").replace("Institute", "Inst"),
            name[:pos] + "x" + name[pos + rng.randrange(2) :],
            rng.choice(
                ["I study at {}, evenings only", "Graduated from {}", "{} student"]
            ),
            "".join(word[0] for word in name.split()) if i % 20 == 4 else name,
        ]
        for answer in [name, name, *(variant.format(name) for variant in variants)]:
            ground_truth[answer] = name
            answer_counts[answer] += 1
    entity_map = resolve_entity_mapping(spark, answer_counts)
    assert len({entity_map[name] for name in ground_truth.values()}) == len(
        set(ground_truth.values())
    )
    aliases = [answer for answer, name in ground_truth.items() if answer != name]
    num_correct = sum(
        entity_map[answer] == entity_map[ground_truth[answer]] for answer in aliases
    )
    assert num_correct >= 0.99 * sum(
        entity_map[answer] is not None for answer in aliases
    )
    assert num_correct >= 0.98 * len(aliases)


@pytest.mark.parametrize("source", ["sample_source", "awkward_source", "empty_source"])
def test_resolution_returns_one_row_per_distinct_answer(spark, request, source):
    source_dir = request.getfixturevalue(source)
    resolved_rows = rows(
        resolve_institutions(read_input(spark, source_dir, "raw_profiles"))
    )
    count_sql = "SELECT institution, count(*) FROM raw_profiles WHERE institution NOTNULL GROUP BY ALL"
    assert [row[:2] for row in resolved_rows] == sorted(
        run_sql(source_dir, count_sql)[1]
    )
    for _, _, entity, method, confidence in resolved_rows:
        assert (entity is not None) == (
            method in {"name", "typo", "mention", "initials"}
        )
        assert confidence is None if entity is None else 0.5 < confidence <= 1
