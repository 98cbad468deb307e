"""Tests for the cleaning rules against manually computed expected results."""

import datetime
from decimal import Decimal

import pytest

from studyloom.operators.cleaning import TableCleaner, ColumnRule, TableRules
from studyloom.operators.imputation import Constant
from studyloom.plans.applications import APPLICATION_COLUMNS
from studyloom.plans.better_fills import impute_birthdate_by_date
from studyloom.plans.learner_rules import COHORTS
from studyloom.plans.source import Source
from studyloom.reports.cohorts import average_cohort_size
from studyloom.reports.learners import learner_kpis
from tests.examples import report
from tests.support import create_df, sort_records, rows, write_source

parse_datetime = datetime.datetime.fromisoformat
day = datetime.date.fromisoformat


@pytest.fixture
def example(spark, example_source):
    return Source(spark, example_source)


def test_cleans_accounts(example):
    accounts_df = example.accounts()
    median = day("1990-06-10")
    assert rows(accounts_df.drop("user_create_date", "user_last_modified_date")) == [
        ("u1", "A@EXAMPLE.ORG", "MALE", day("2000-01-05"), "PUNE", 501, "MH"),
        ("u2", "UNKNOWN", "MALE", median, "PUNE", 501, "MH"),
        ("u3", "NULL", "DO NOT WANT TO SPECIFY", day("1995-03-20"), "NULL", 501, "MH"),
        ("u4", "UNKNOWN", "MALE", median, "PUNE", 501, "KA"),
        ("u5", "E@EXAMPLE.ORG", "", median, "LAGOS", 77, "MH"),
    ]
    assert set(rows(accounts_df.select("user_create_date"))) == {
        (parse_datetime("2024-03-01 10:11:12.123"),)
    }


def test_chronological_median_differs_from_lexicographic_median(example):
    imputed_df = impute_birthdate_by_date(example.raw("raw_accounts")).filter(
        "was_filled"
    )
    assert rows(imputed_df) == [
        (key, day("1995-03-20"), True) for key in ("u4", "u5", "u6")
    ]


def test_cleans_profiles(example):
    assert rows(example.profiles()) == [
        ("", "MSC", "SOUTH", "N/A", "KENYA"),
        ("u1", "BSC", "NORTH", "MATH", "INDIA"),
        ("u2", "BSC", "NORTH", "MATH", "UNKNOWN"),
        ("u3", "BSC", "", "UNKNOWN", ""),
        ("u6", "BSC", "NORTH", "MATH", "UNKNOWN"),
    ]


def test_cleans_applications(example):
    latest = parse_datetime("2024-02-01 08:00")
    assert rows(example.applications().select(*APPLICATION_COLUMNS)) == [
        ("", "NULL", "NULL", latest, 10),
        ("u1", "O#1", "C1", latest, 10),
        ("u1", "O#1", "C1", latest, 10),
        ("u1", "O#3", "C1", latest, 10),
        ("u2", "O#1", "C1", latest, 10),
        ("u3", "O#2", "C2", parse_datetime("2024-02-01 04:30"), 20),
        ("u6", "O#1", "C1", latest, 10),
    ]


def test_unimputed_missing_values_stay_null_and_are_flagged(example):
    unimputed_df = example.applications(fill=["status"]).filter("enrollment_id = 'u2'")
    assert rows(unimputed_df) == [("u2", "O#1", None, None, 10, True, True, True)]


def test_cleans_cohorts(example):
    assert rows(example.cohorts()) == [
        (
            "H",
            "C1",
            parse_datetime("2022-12-02 16:53:20"),
            parse_datetime("2023-11-14 22:13:20.123"),
            100,
        ),
        ("H", "C2", parse_datetime("2024-01-01"), None, 40),
        ("NULL", "null", None, None, None),
    ]


def test_cleans_opportunities(example):
    assert rows(example.opportunities()) == [
        ("O#1", "DATA CAMP", "COURSE", "UNKNOWN", "WHY?"),
        ("O#2", "NULL", "EVENT", "", "NULL"),
    ]


def test_builds_master_table_and_kpis(example):
    master_df = example.master()
    columns = [
        "learner_id",
        "country",
        "status",
        "cohort_code",
        "size",
        "opportunity_name",
    ]
    assert rows(master_df.select(*columns)) == [
        ("u1", "INDIA", 10, "C1", 100, "DATA CAMP"),
        ("u1", "INDIA", 10, "C1", 100, "DATA CAMP"),
        ("u2", "UNKNOWN", 10, "C1", 100, "DATA CAMP"),
        ("u3", "", 20, "C2", 40, "NULL"),
    ]
    assert rows(learner_kpis(master_df)) == [(4, 3, 3, 2, 2, 2)]
    assert rows(average_cohort_size(master_df)) == [(4, 2, 85.0, 70.0)]


def test_campaigns_round_means_half_up_and_deduplicate_after_title_casing(example):
    columns = [
        "campaign_name",
        "delivery_status",
        "outbound_clicks",
        "landing_page_views",
        "cpc",
    ]
    assert rows(example.campaigns().select(*columns)) == [
        ("Jan.Promo 2nd", None, 11, 3, Decimal("1.01")),
        ("Spring E-Mail", "Active", 11, 3, Decimal("1.01")),
        ("Spring E-Mail", "Not_Delivering", 10, 2, Decimal("1.00")),
        ("Spring E-Mail", "Paused", 11, 3, Decimal("1.01")),
    ]


def test_rejects_rows_when_imputed_value_exceeds_max_length(spark, tmp_path):
    names = ["x" * 151, "x" * 151, None, "short"]
    reports = [report(name, "", None, 1, "1") for name in names]
    campaigns_df = Source(
        spark, write_source(tmp_path, raw_campaigns=reports)
    ).campaigns()
    assert rows(campaigns_df.select("campaign_name", "outbound_clicks")) == [
        ("Short", None)
    ]


def test_imputed_mean_overflow_does_not_fail_load(spark, tmp_path):
    max_decimal = "9" * 18 + "." + "9" * 10
    reports = [report("ads", "", 1, 1, cpc) for cpc in (max_decimal, None)]
    campaigns_df = Source(
        spark, write_source(tmp_path, raw_campaigns=reports)
    ).campaigns()
    assert rows(campaigns_df.select("cpc")) == [(None,), (Decimal(max_decimal),)]


def test_quarantines_rejected_rows_with_raw_values_and_reason(spark, tmp_path):
    sizes = {
        "copied": ["1", " 1", "1"],
        "disputed": ["1", "2", "2"],
        "rescued": ["1", "x"],
        None: ["1"],
    }
    records = [("H", code, None, None, size) for code in sizes for size in sizes[code]]
    raw_df = Source(spark, write_source(tmp_path, raw_cohorts=records)).raw(
        "raw_cohorts"
    )
    cleaner = TableCleaner(raw_df, COHORTS, fills={})
    valid_df, rejected_df = cleaner.split()
    assert rows(valid_df) == rows(cleaner.loaded())
    assert rows(valid_df.select("cohort_code", "size")) == [
        ("copied", 1),
        ("rescued", 1),
    ]
    assert rows(
        rejected_df.select("cohort_code", "size", "reason", "row_count")
    ) == sort_records(
        [
            ("copied", " 1", "surplus copy", 2),
            ("disputed", "1", "shared key", 1),
            ("disputed", "2", "shared key", 2),
            ("rescued", "x", "invalid size", 1),
            (None, "1", "missing cohort_code", 1),
        ]
    )


@pytest.mark.parametrize(
    ("key_rules", "keys"),
    [([], ["?", "a"]), ([ColumnRule("id", fill=Constant("?"))], ["a"])],
)
def test_validates_cleaned_key_with_or_without_imputation_rule(spark, key_rules, keys):
    raw_df = create_df(spark, [("a", 1), ("?", 2), (None, 3)], "id string, value int")
    valid_df, _ = TableCleaner(
        raw_df, TableRules(key_rules, key="id"), fills={}
    ).split()
    assert [key for key, _ in rows(valid_df)] == keys
