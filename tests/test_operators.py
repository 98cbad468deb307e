"""Check generic operators against plain Python, with skewed groups spanning many partitions."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.operators import joins, keys, ordering, overlap, statistics
from studyloom.operators.answers import clean_answers
from studyloom.operators.filters import apply_dashboard_filters
from studyloom.operators.imputation import Constant, Mode
from studyloom.operators.intervals import count_active
from studyloom.operators.projection import conform_schema
from tests.support import create_df, sort_records, rows

pytestmark = pytest.mark.usefixtures("many_partitions")

EVENT_SCHEMA = "team string, step int, value int"


@pytest.fixture(scope="module")
def events():
    """Return events skewed toward one group, with mostly null values and many ties."""
    rng = random.Random(5)
    teams = ["hot"] * 6 + ["a", "b", "c", "z", "", None]
    values = [None] * 20 + [1, 2, 2, 7]
    return [(rng.choice(teams), step, rng.choice(values)) for step in range(600)] + [
        ("hot", step, None) for step in range(600, 900)
    ]


def test_rows_are_numbered_in_order_without_gaps(spark, events):
    records = [(team, value) for team, _, value in events]
    numbered = ordering.global_row_number(
        create_df(spark, records, "a string, b int"), ["a", "b"]
    )
    assert rows(numbered) == [
        (number, *row) for number, row in enumerate(sort_records(records), 1)
    ]


def test_surrogate_keys_are_gapless_and_stable_across_reads(spark, events):
    skewed_df = create_df(spark, events, EVENT_SCHEMA).repartition(20, "team")
    numbered = ordering.add_surrogate_key(skewed_df, "id", first=11)
    result = rows(numbered)
    assert [row[0] for row in result] == list(range(11, 11 + len(events)))
    assert sort_records(row[1:] for row in result) == sort_records(events)
    assert rows(numbered.repartition(3)) == result


@pytest.mark.parametrize("by", [["team"], []])
def test_running_totals_accumulate_across_partitions(spark, events, by):
    running_sums, expected = Counter(), []
    for team, step, _ in events:
        expected.append(
            (step, running_sums[team if by else None], team if by else None)
        )
        running_sums[team if by else None] += step
    totals = ordering.running_total(
        create_df(spark, events, EVENT_SCHEMA), "step", ["step"], by
    )
    assert rows(totals.select("step", "total_before", "group_total")) == [
        (step, total, running_sums[group]) for step, total, group in expected
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_previous_values_propagate_across_all_null_partitions(
    spark, events, descending
):
    last_values, expected = {}, []
    for team, step, value in reversed(events) if descending else events:
        expected.append((step, last_values.get(team)))
        if value is not None:
            last_values[team] = value
    order_by = [F.desc("step") if descending else "step"]
    df = create_df(spark, events, EVENT_SCHEMA)
    result = ordering.with_previous_value(
        df, F.col("value"), "last", order_by, ["team"]
    )
    assert rows(result.select("step", "last")) == sort_records(expected)


@pytest.mark.parametrize("bucket_width", [None, 7, 1000])
def test_exact_quantiles_use_nearest_rank(spark, events, bucket_width):
    fractions = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    records = [(team, step // 3) for team, step, _ in events] + [("hot", None)]
    expected = []
    for team in {team for team, _ in records}:
        values = sorted(
            value for group, value in records if group == team and value is not None
        )
        ranks = [math.ceil(len(values) * fraction) for fraction in fractions.values()]
        expected.append((team, len(values), *(values[rank - 1] for rank in ranks)))
    df = create_df(spark, records, "team string, value int")
    bucket = bucket_width and F.floor(F.col("value") / bucket_width)
    quantiles = statistics.exact_quantiles(df, "value", fractions, ["team"], bucket)
    assert rows(quantiles) == sort_records(expected)


@pytest.mark.parametrize(
    ("values", "median"),
    [("dcba", "b"), ("cab", "b"), ("aaaz", "a"), ([None], None), ([], None)],
)
def test_median_is_not_interpolated(spark, values, median):
    df = create_df(spark, [(value,) for value in values], "value string")
    assert rows(statistics.lower_median(df, "value")) == [(median,)]


def test_modes_break_ties_by_code_point_and_are_null_for_all_null_columns(spark):
    values = ["\U0001f600", "\uffee", "\U0001f600", "\uffee", "a", None, None, None]
    df = create_df(
        spark, [(value, None) for value in values], "voted string, silent string"
    )
    columns = {name: F.col(name) for name in df.columns}
    assert rows(statistics.compute_modes(df, columns)) == [("\uffee", None)]


@pytest.mark.parametrize(("match_nulls", "null_label"), [(False, None), (True, "none")])
def test_lookup_join_matches_null_keys_only_when_enabled(
    spark, match_nulls, null_label
):
    facts = create_df(spark, [("a",), ("a",), ("b",), (None,)], "code string")
    lookup = create_df(
        spark, [("a", "first"), (None, "none")], "id string, label string"
    )
    result = joins.lookup_join(facts, lookup, {"code": "id"}, "left", match_nulls)
    assert rows(result) == [
        (None, null_label),
        ("a", "first"),
        ("a", "first"),
        ("b", None),
    ]


def test_attaching_empty_statistics_preserves_rows(spark):
    result = joins.attach_statistics(
        spark.range(2), create_df(spark, [], "mode string")
    )
    assert rows(result) == [(0, None), (1, None)]


def test_primary_key_check_rejects_null_and_duplicate_keys(spark):
    df = create_df(
        spark, [("a", 1), ("b", 1), ("b", 1), (None, 1)], "id string, value int"
    )
    assert rows(keys.check_primary_key(df, ["id"])) == [(None, 1), ("b", 2)]
    keys.require_primary_key(df.filter("id = 'a'"), ["id"])
    with pytest.raises(keys.PrimaryKeyError):
        keys.require_primary_key(df, ["id"])


def test_rows_differing_only_by_nulls_are_key_conflicts(spark):
    records = [("a", None, "x"), ("a", "x", None), ("b", None, None), ("b", None, None)]
    df = create_df(
        spark, [*records, (None, "x", "x")], "id string, one string, two string"
    )
    assert rows(keys.drop_key_conflicts(df, "id")) == [("b", None, None)]


def test_upsert_selects_only_new_keys_and_newer_versions(spark):
    schema = "id string, version int, value string"
    existing = create_df(
        spark, [("a", 2, "old"), ("b", 2, "old"), ("c", None, "old")], schema
    )
    newer = [("b", 3, "new"), ("c", 0, "new"), ("d", None, "new")]
    incoming = [("a", 1, "stale"), ("a", 2, "again"), *newer]
    upserts = keys.select_rows_to_upsert(
        create_df(spark, incoming, schema), existing, ["id"], ["version"]
    )
    assert rows(upserts) == newer


@pytest.mark.parametrize("extra", [[-1], [63], [64], [None], [None, None]])
def test_primary_key_check_detects_null_or_duplicate_row_number(spark, extra):
    ids = [(i,) for i in [*range(-70, 200), 2**62]]
    keys.require_primary_key(create_df(spark, ids, "id bigint"), ["id"])
    with pytest.raises(keys.PrimaryKeyError):
        keys.require_primary_key(
            create_df(spark, ids + [*zip(extra)], "id bigint"), ["id"]
        )


def test_conform_schema_casts_by_name_and_enforces_max_length(spark):
    schema = StructType.fromDDL("name string, size int")
    df = create_df(spark, [("7", "éé", "x")], "size string, name string, extra string")
    assert rows(conform_schema(df, schema, {"name": 2})) == [("éé", 7)]
    with pytest.raises(SparkRuntimeException, match="name is longer than 1"):
        conform_schema(df, schema, {"name": 1}).collect()


def test_dashboard_filters_support_open_ended_ranges_and_exclude_nulls(spark):
    records = [("a", 1), ("a", 2), ("a", None), ("b", 1), (None, 1)]
    df = create_df(spark, records, "kind string, day int")
    assert rows(apply_dashboard_filters(df, {"kind": ["a"]}, {"day": (None, 2)})) == [
        ("a", 1)
    ]
    assert rows(apply_dashboard_filters(df, {"kind": []})) == []
    assert rows(apply_dashboard_filters(df)) == rows(df)


def test_members_with_overlapping_intervals_are_counted_once(spark):
    rng = random.Random(2)
    intervals = []
    active_members = set()
    for _ in range(60):
        kind, member, start = rng.choice("xy"), rng.randrange(6), rng.randrange(90)
        end = start + rng.choice([0, 1, 5, 12])
        intervals.append((kind, member, start, end))
        active_members.update(
            (kind, period, member) for period in range(start, end + 1)
        )
    expected = Counter((kind, period) for kind, period, _ in active_members)
    df = create_df(spark, intervals, "kind string, member int, first int, last int")
    active_counts = count_active(df, "member", ["kind"])
    assert rows(active_counts) == sort_records(
        (*key, count) for key, count in expected.items()
    )


def test_cooccurrence_counts_are_complete_for_any_basket_size(spark):
    rng = random.Random(3)
    chunk_size = overlap.CHUNK_SIZE
    sizes = [
        1,
        2,
        2,
        3,
        chunk_size,
        chunk_size + 1,
        chunk_size + 2,
        3 * chunk_size,
        3 * chunk_size,
    ]
    baskets = [sorted(rng.sample(range(3 * chunk_size), size)) for size in sizes]
    expected = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    memberships = [
        (member, item) for member, basket in enumerate(baskets) for item in basket * 2
    ]
    df = create_df(spark, memberships, "member int, item int")
    cooccurrences = overlap.count_cooccurrences(
        overlap.collect_baskets(df, "member", "item")
    )
    assert rows(cooccurrences) == sort_records(
        (*pair, count) for pair, count in expected.items()
    )


def test_clean_answers_applies_custom_rules(spark):
    records = [
        (1, " tea\t", "-"),
        (2, "TEA", "a  b"),
        (3, "milk", "x"),
        (4, None, "x"),
        (5, "-", None),
    ]
    df = create_df(spark, records, "id int, drink string, note string")
    cleaned = clean_answers(
        df, {"drink": Mode(), "note": Constant("?")}, ["-"], ["drink", "note"]
    )
    assert rows(cleaned) == [
        (1, "TEA", "?", 1),
        (2, "TEA", "A B", 0),
        (3, "MILK", "X", 0),
        (4, "TEA", "X", 1),
    ]
