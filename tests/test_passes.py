"""Batch loads and streams avoid redundant passes over the data without losing rows."""

import re

import pytest
from pyspark.sql import functions as F

from studyloom.functions.parsing import parse_integer
from studyloom.functions.text import trim_text
from studyloom.jobs.refresh import refresh_learners
from studyloom.jobs.staging import RejectedRowsError, load_staging
from studyloom.operators.cleaning import TableCleaner, ColumnRule, TableRules
from studyloom.operators.imputation import Mode
from studyloom.operators.ordering import add_surrogate_key
from studyloom.plans.learner_rules import STAGING_RULES
from studyloom.sources.sifting import EXCLUDED_FLAG, retained_partition_path
from studyloom.sources.tables import stream_input
from studyloom.sources.warehouse import Warehouse
from studyloom.streaming.applications import append_master_rows
from tests.examples import EXAMPLE_TABLES
from tests.support import (
    assert_matches_definition,
    append_source_file,
    capture_executed_plans,
    create_df,
    sort_records,
    rows,
)

COLUMN_RULES = [
    ColumnRule("id", trim_text),
    ColumnRule("hours", parse_integer, converts=True),
]
# The invalid rows are synthetic test data.
EDGE_CASE_ROWS = [
    ("1", "single"),
    *[("2", "copy")] * 2,
    ("02", " copy"),
    ("3", "shared"),
    ("4", "shared"),
    ("5", "half"),
    ("many", "half"),
    *[("6", None)] * 2,
    (None, ""),
    *[(None, None)] * 2,
]


@pytest.fixture(autouse=True)
def whole_paths_in_plans(set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})


def filter_plans(plans, *substrings):
    return [
        plan for plan in plans if all(substring in plan for substring in substrings)
    ]


def build_edge_case_cleaning(spark, records, **rules):
    raw = create_df(spark, records, "hours string, id string")
    return TableCleaner(
        raw, TableRules(COLUMN_RULES, lambda df: df.dropna("all"), **rules), fills={}
    )


@pytest.mark.parametrize(
    ("table", "column"), [("accounts", "email"), ("applications", "enrollment_id")]
)
def test_load_cleans_in_one_pass_without_sorting(
    spark, awkward_source, target, table, column
):
    with capture_executed_plans(spark) as plans:
        staged = load_staging(spark, awkward_source, target, [table]).read(table)
    [cleaning_plan] = filter_plans(plans, f"raw_{table}.parquet", f"{column}:string")
    assert ") Sort\n" not in cleaning_plan
    flag_columns = [name for name in staged.columns if name.endswith("_filled")]
    assert_matches_definition(
        staged.drop(*flag_columns), awkward_source, f"clean_{table}"
    )


@pytest.mark.parametrize(
    ("written", "broadcast"), [(False, "1m"), (True, "1m"), (True, "-1")]
)
def test_one_and_two_pass_splits_agree_on_null_and_duplicate_keys(
    spark, target, set_conf, written, broadcast
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    loaded, rejected = build_edge_case_cleaning(spark, EDGE_CASE_ROWS, key="id").split(
        target if written else None
    )
    assert rows(loaded) == [(None, ""), (1, "single"), (2, "copy"), (5, "half")]
    assert rows(rejected) == [
        ("02", " copy", "surplus copy", 2),
        ("3", "shared", "shared key", 1),
        ("4", "shared", "shared key", 1),
        ("6", None, "missing id", 2),
        ("many", "half", "invalid hours", 1),
    ]


def test_quarantine_sort_excludes_redundant_raw_row_copy(spark, target):
    _, rejected = build_edge_case_cleaning(spark, EDGE_CASE_ROWS, key="id").split(
        target
    )
    with capture_executed_plans(spark) as plans:
        rejected.collect()
    sort_inputs = re.findall(r"\) Sort\b.*\nInput.*", plans[0])
    assert sort_inputs and not filter_plans(sort_inputs, "_raw#")


def test_one_pass_split_preserves_duplicates_and_nulls_in_unkeyed_table(spark, target):
    cleaner = build_edge_case_cleaning(spark, EDGE_CASE_ROWS)
    loaded, rejected = cleaner.split(target)
    stored = spark.read.schema(loaded.schema).parquet(retained_partition_path(target))
    assert rows(loaded) == rows(stored) == rows(cleaner.loaded())
    assert rows(rejected) == [("many", "half", "invalid hours", 1)]
    with pytest.raises(ValueError, match="distinct"):
        build_edge_case_cleaning(spark, EDGE_CASE_ROWS, distinct=True).split(target)


@pytest.mark.parametrize("key", [None, "id"])
@pytest.mark.parametrize("records", [[], [("many", "a")]])
def test_table_with_no_valid_rows_is_readable(spark, target, key, records):
    loaded, rejected = build_edge_case_cleaning(spark, records, key=key).split(target)
    assert (
        rows(loaded)
        == rows(
            spark.read.schema(loaded.schema).parquet(retained_partition_path(target))
        )
        == []
    )
    assert rows(rejected) == sort_records(
        (*record, "invalid hours", 1) for record in records
    )


def test_failed_strict_load_only_counts_rejects_in_remaining_tables(
    spark, example_source, target
):
    # The invalid rows are synthetic. The first profile is a duplicate only after imputation.
    profiles = [("L#u1", None, "North", "Math", "India"), (None,) * 5]
    append_source_file(
        example_source, "raw_accounts", EXAMPLE_TABLES["raw_accounts"][:1]
    )
    append_source_file(example_source, "raw_profiles", profiles)
    append_source_file(
        example_source, "raw_applications", [(None, "O#1", "", "soon", None)] * 3
    )
    with capture_executed_plans(spark) as plans, pytest.raises(
        RejectedRowsError
    ) as exc_info:
        load_staging(spark, example_source, target, list(STAGING_RULES), strict=True)
    counts = {
        "accounts": 1,
        "profiles": 2,
        "applications": 3,
        "cohorts": 0,
        "opportunities": 0,
    }
    assert exc_info.value.blocking_rows == counts
    assert len(filter_plans(plans, "raw_applications.parquet")) == 1
    assert not filter_plans(plans, f"{target}/profiles") + filter_plans(
        plans, f"{target}/applications"
    )


def test_unkeyed_validation_needs_imputation_only_for_required_and_length_limited_columns():
    limits = {"free": None, "required": None, "limited": 5}
    columns = [
        ColumnRule(name, fill=Mode(), max_length=limit)
        for name, limit in limits.items()
    ]
    assert TableRules(columns, required=["required"]).deciding_fills == [
        "required",
        "limited",
    ]
    assert TableRules(columns, key="id").deciding_fills == list(limits)


def test_master_stream_runs_each_step_once_per_micro_batch(
    spark, example_source, target
):
    refresh_learners(spark, example_source, target)
    # The invalid rows are synthetic test data.
    incoming = [
        ("L#u2", "O#2", "C2", "2025-01-01", "10"),
        (None, "O#2", "C2", "2025-01-01", "10"),
        ("L#u2", "O#2", "C2", "soon", "10"),
        (None,) * 5,
    ]
    append_source_file(example_source, "raw_applications", incoming * 2)
    with capture_executed_plans(spark) as plans:
        stream = stream_input(spark, example_source, "raw_applications")
        append_master_rows(stream, target).awaitTermination()
    assert len(filter_plans(plans, "Scan ExistingRDD")) == 1
    # Joined rows are written twice: once to assign row numbers, then to the master table.
    assert (
        len(filter_plans(plans, "InsertInto", "opportunity_name", "institution")) == 2
    )

    snapshot = Warehouse(spark, target).current()
    assert snapshot.read("applications").count() == 11
    assert rows(snapshot.read("master").select("index_no")) == [
        (i,) for i in range(1, 7)
    ]
    assert (
        rows(snapshot.read("unmatched_applications").select("learner_id"))
        == [(None,)] * 2
    )
    quarantine = snapshot.read("applications_quarantine")
    assert rows(quarantine) == [(*incoming[2], "invalid apply_date", 2)]


@pytest.mark.parametrize("compiled", [True, False])
@pytest.mark.parametrize(
    ("size", "aside"),
    [(90, "id % 3 = 0 OR id < 30"), (9, "true"), (9, "false"), (0, "id > 1")],
)
def test_excluded_rows_leave_no_gaps_in_surrogate_keys(
    spark, set_conf, compiled, size, aside
):
    if not compiled:
        set_conf({"spark.sql.codegen.wholeStage": "false"})
        set_conf({"spark.sql.codegen.factoryMode": "NO_CODEGEN"})
    flagged = spark.range(size, numPartitions=4).withColumn(
        EXCLUDED_FLAG, F.expr(aside)
    )
    numbered = add_surrogate_key(flagged, "number", first=11, sifted=True)
    num_retained = flagged.filter(~F.col(EXCLUDED_FLAG)).count()
    expected = [(None, True)] * (size - num_retained) + [
        (11 + i, False) for i in range(num_retained)
    ]
    assert rows(numbered.select("number", EXCLUDED_FLAG)) == expected
    assert rows(numbered.drop("number")) == rows(flagged)
