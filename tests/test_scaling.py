"""Check query plan properties that matter at scale but do not affect results on small data."""

import datetime
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from studyloom.jobs.refresh import assign_master_row_numbers, read_staged_tables
from studyloom.jobs.staging import load_staging
from studyloom.matching.components import link_within_groups, with_component
from studyloom.models.segments import learner_segments
from studyloom.models.suggestions import join_rankings
from studyloom.operators.cleaning import TableCleaner
from studyloom.operators.filters import apply_dashboard_filters
from studyloom.operators.joins import lookup_join
from studyloom.operators.keys import drop_key_conflicts
from studyloom.operators.ordering import add_surrogate_key, global_row_number, top_rows
from studyloom.operators.skew import find_hot_keys, salted_lookup_join
from studyloom.plans.learner_rules import PROFILES, STAGING_RULES
from studyloom.plans.master import join_cohorts, build_numbered_master
from studyloom.plans.source import Source
from studyloom.reports.cohorts import cohort_trend
from studyloom.reports.learners import learner_kpis
from studyloom.sources.warehouse import Warehouse
from studyloom.streaming.applications import join_within_interval
from tests.support import (
    assert_matches_definition,
    append_source_file,
    get_executed_plan,
    rows,
    count_shuffled_rows,
)

NUM_ROWS = 60_000


@pytest.fixture
def large_tables(set_conf):
    """Configure Spark to treat the test tables as if they were far too large to fit in memory."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(NUM_ROWS, numPartitions=16).select(
        key, F.md5(F.hex("id")).alias("payload")
    )


def get_max_partition_rows(df):
    """Return the largest partition's row count, collecting all columns to prevent pruning."""
    partition_counts = Counter(
        row[0] for row in rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_counts.values())


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_with_aggregate_splits_skewed_partition(skewed, how):
    totals = skewed.groupBy("key").count()
    assert get_max_partition_rows(skewed.join(totals, "key", how)) > NUM_ROWS / 3
    assert (
        get_max_partition_rows(lookup_join(skewed, totals, ["key"], how)) < NUM_ROWS / 5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salting_distributes_highly_compressible_duplicates(
    skewed, set_conf, many_partitions, how
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates = skewed.withColumn("payload", F.lit("same"))
    lookup = (
        skewed.filter(F.col("key") % 2 == int(how == "left_anti"))
        .groupBy("key")
        .count()
    )
    unsalted = lookup_join(duplicates, lookup, ["key"], how)
    salted = salted_lookup_join(duplicates, lookup, "key", ["payload"], how)
    assert find_hot_keys(duplicates, F.col("key")) == [0]
    assert rows(salted) == rows(unsalted)
    assert (
        get_max_partition_rows(salted)
        < NUM_ROWS / 5
        < NUM_ROWS / 3
        < get_max_partition_rows(unsalted)
    )


@pytest.mark.usefixtures("many_partitions")
def test_salted_left_join_distributes_null_keys(skewed, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts = skewed.withColumn("key", F.nullifzero("key"))
    lookup = facts.groupBy("key").count()
    salted = salted_lookup_join(facts, lookup, "key", ["payload"], "left")
    assert rows(salted) == rows(facts.join(lookup, "key", "left"))
    assert get_max_partition_rows(salted) < NUM_ROWS / 5


def segment_skewed_learners(skewed):
    category = F.concat(F.lit("c"), F.col("key") % 97).alias("category")
    return learner_segments(
        skewed.select(F.col("payload").alias("learner_id"), category)
    )


def link_skewed_groups(skewed):
    pairs = skewed.withColumns(
        {"key": F.ceil(F.col("key") / 30), "other": F.lit("same")}
    )
    return link_within_groups(pairs, "payload", ["key", "other"])


def label_skewed_components(skewed):
    edges = skewed.filter("key < 9").select(
        F.col("key").alias("node"), F.lit(1).alias("peer")
    )
    return with_component(skewed, "key", edges)


def join_skewed_cohorts(skewed):
    applications = skewed.toDF("cohort_code", "learner_id").withColumn(
        "apply_date", F.lit(0)
    )
    return join_cohorts(applications, applications.groupBy("cohort_code").count())


def join_skewed_first_week(skewed):
    start = F.lit(datetime.datetime(2024, 1, 1))
    signups = skewed.select(
        F.col("key").alias("user_id"), start.alias("created")
    ).distinct()
    applications = skewed.toDF("enrollment_id", "opportunity_id").withColumn(
        "apply_date", start
    )
    return join_within_interval(
        signups, applications, datetime.timedelta(days=7), salts=8
    )


def read_skewed_rankings(skewed):
    basket = (
        F.when(F.col("key") == 0, F.col("payload")).otherwise("large").alias("basket")
    )
    requests = skewed.select(basket, F.col("key").alias("audience"))
    return join_rankings(requests, requests.groupBy("audience").count())


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "step",
    [
        segment_skewed_learners,
        link_skewed_groups,
        label_skewed_components,
        join_skewed_cohorts,
        join_skewed_first_week,
        read_skewed_rankings,
    ],
)
def test_partition_skew_is_bounded_without_broadcasts(skewed, set_conf, step):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    assert NUM_ROWS / 20 < get_max_partition_rows(step(skewed)) < NUM_ROWS / 5


def test_master_join_salts_hot_learner_key(spark, example_source):
    append_source_file(
        example_source, "raw_applications", [("L#u2", "O#1", "C1", None, "10")] * 2000
    )
    master = Source(spark, example_source).master()
    assert "_salt" in get_executed_plan(master)
    assert_matches_definition(master, example_source, "master_rows")


@pytest.mark.usefixtures("large_tables")
def test_global_row_number_distributes_duplicates_across_partitions(skewed):
    assert (
        get_max_partition_rows(global_row_number(skewed.select("key"), ["key"]))
        < NUM_ROWS / 5
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_stay_gapless_when_task_retries_reorder_rows(skewed):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield next(batches)
            raise ConnectionError("task lost, as staged by the test")
        for batch in batches:
            yield batch.sort_by("payload")

    df = skewed.coalesce(2)
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    expected = [(number, *row) for number, row in enumerate(rows(df), start=1)]
    assert rows(global_row_number(flaky_df, df.columns)) == expected
    numbered = add_surrogate_key(flaky_df, "number")
    assert rows(numbered.select("number")) == [row[:1] for row in expected]
    assert rows(numbered.drop("number")) == [row[1:] for row in expected]


def test_keyed_load_above_broadcast_limit_avoids_full_row_shuffle(
    spark, sample_source, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    raw = Source(spark, sample_source).raw("raw_profiles")
    loaded, _ = TableCleaner(raw, PROFILES, PROFILES.fill_values(raw)).split()
    assert "hashpartitioning" not in get_executed_plan(loaded)
    assert_matches_definition(loaded, sample_source, "clean_profiles")


@pytest.mark.usefixtures("large_tables")
def test_null_keys_are_salted_in_keyed_load_and_after_upsert(
    spark, example_source, target
):
    append_source_file(
        example_source, "raw_profiles", [(None, "BSc", "North", "Math", "India")] * 3000
    )
    raw = Source(spark, example_source).raw("raw_profiles")
    loaded, rejected = TableCleaner(raw, PROFILES, PROFILES.fill_values(raw)).split()
    assert_matches_definition(loaded, example_source, "clean_profiles")
    assert rows(rejected.select("reason", "row_count")) == [
        ("missing learner_id", 3000)
    ]
    with Warehouse(spark, target).publish() as draft:
        draft.replace("raw", raw)
        draft.upsert("raw", raw.filter("learner_id IS NULL").distinct(), ["learner_id"])
    assert rows(draft.read("raw")) == rows(raw.distinct())
    assert "_salt" in get_executed_plan(rejected) and "_salt" in get_executed_plan(
        draft.read("raw")
    )


def test_drop_key_conflicts_partially_aggregates_before_shuffle(skewed):
    plan = get_executed_plan(drop_key_conflicts(skewed, "key"))
    assert len(re.findall("Exchange ", plan)) == 1
    assert "partial_min" in plan.partition("Exchange ")[2]
    assert "Window" not in plan


def test_top_rows_applies_limit_before_shuffle(skewed):
    grouped_plan = get_executed_plan(top_rows(skewed, ["payload"], 3, by=["key"]))
    assert re.search(
        r"WindowGroupLimit .* Partial", grouped_plan.partition("Exchange ")[2]
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        top_rows(skewed, ["payload"], 3)
    )


@pytest.mark.usefixtures("large_tables")
def test_master_scans_each_table_once_without_forced_broadcasts(spark, sample_source):
    plan = get_executed_plan(Source(spark, sample_source).master())
    assert not re.search("Broadcast|Cartesian|Python|Window|SinglePartition", plan)
    assert len(re.findall("FileScan", plan)) == 5


@pytest.mark.usefixtures("large_tables")
def test_report_from_raw_tables_prunes_unused_columns_before_shuffle(
    spark, example_source
):
    plan = get_executed_plan(cohort_trend(Source(spark, example_source).master()))
    aggregates = "".join(re.findall(r"functions=\[.*", plan))
    assert "size" in aggregates
    assert not re.search("email|major|tracking_questions", aggregates)


def test_distinct_counts_limit_row_expansion_before_aggregation(spark, example_source):
    plan = get_executed_plan(learner_kpis(Source(spark, example_source).master()))
    *_, master_projections = re.findall(r"Expand \[(\[.*\])\],", plan)
    assert master_projections.count("], [") == 1


def test_master_is_numbered_before_adding_dimension_columns(spark, example_source):
    master = build_numbered_master(Source(spark, example_source).learner_tables())
    scratch_files = [file for file in master.inputFiles() if example_source not in file]
    assert not {"size", "start_date", "category"} & set(
        spark.read.parquet(*scratch_files).columns
    )


def test_master_shuffles_each_row_once_without_sorting_joined_rows(
    spark, sample_source, target, set_conf, monkeypatch
):
    tables = read_staged_tables(
        load_staging(spark, sample_source, target, list(STAGING_RULES))
    )
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    dimensions = {
        name: F.broadcast(getattr(tables, name))
        for name in ("cohorts", "opportunities")
    }
    joined_dfs = []

    def add_surrogate_key_spy(df, name):
        joined_dfs.append(df)
        return add_surrogate_key(df, name)

    monkeypatch.setattr(
        "studyloom.plans.master.add_surrogate_key", add_surrogate_key_spy
    )
    build_numbered_master(tables._replace(busy_learners=["nobody"], **dimensions))
    join_inputs = (tables.accounts, tables.profiles, tables.applications)
    assert (
        0
        < count_shuffled_rows(joined_dfs[0])
        <= sum(table.count() for table in join_inputs)
    )
    assert "Sort " not in get_executed_plan(joined_dfs[0]).partition("SortMergeJoin")[0]


def test_key_hash_collisions_do_not_affect_cleaning(spark, awkward_source, monkeypatch):
    raw = Source(spark, awkward_source).raw("raw_profiles")
    cleaner = TableCleaner(raw, PROFILES, PROFILES.fill_values(raw))
    expected = [rows(df) for df in cleaner.split()]
    monkeypatch.setattr(F, "xxhash64", lambda key: F.hash(key) % 3)
    assert [rows(df) for df in cleaner.split()] == expected


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_set_in_session(
    spark, target, chosen, codec
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    with Warehouse(session, target).publish() as draft:
        [file] = draft.replace(
            "numbers", session.range(3, numPartitions=1)
        ).inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec


def test_appended_rows_are_numbered_without_reading_master(spark, target, monkeypatch):
    with Warehouse(spark, target).publish() as draft:
        draft.replace("master", add_surrogate_key(spark.range(3), "index_no"))
        draft.append("master", assign_master_row_numbers(draft, spark.range(2)))
    with Warehouse(spark, target).publish() as draft:
        monkeypatch.setattr(draft, "read", None)
        assert rows(assign_master_row_numbers(draft, spark.range(1))) == [(6, 0)]


def test_dashboard_query_pushes_down_filters_and_prunes_columns(
    spark, sample_source, target
):
    with Warehouse(spark, target).publish() as draft:
        draft.replace("master", Source(spark, sample_source).master())
    ranges = {"apply_date": (datetime.date(2024, 1, 1), None)}
    filtered_df = apply_dashboard_filters(
        draft.read("master"), {"gender": ["MALE"]}, ranges
    )
    plan = get_executed_plan(learner_kpis(filtered_df))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    pushed_filters = scan.partition("PushedFilters")[2]
    assert "EqualTo(gender,MALE), GreaterThanOrEqual(apply_date" in pushed_filters
    assert "major" not in scan
