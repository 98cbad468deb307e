"""Test every report and audit against hand-computed results on data with ties, gaps and duplicates.

All people, addresses and campaigns are synthetic test data.
"""

import datetime
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from studyloom.catalog import all_queries
from tests.support import assert_same_rows, rows, write_source

day = datetime.date.fromisoformat
time = datetime.datetime.fromisoformat
JANUARY, FEBRUARY, MARCH = (datetime.date(2024, month, 1) for month in (1, 2, 3))
JAN_2, JAN_3, JAN_9, MAR_2 = map(
    time, ["2024-01-02", "2024-01-03", "2024-01-09", "2024-03-02"]
)


def make_signup(user_id, gender, created_day, modified_day, *details):
    timestamps = [
        d and f"2024-01-{d:02}T00:00:00Z" for d in (created_day, modified_day)
    ]
    return user_id, f"{user_id}@example.org", gender, *timestamps, *details


def report(
    name, clicks, views, results, cost, spent, date, account="main", kind="lead"
):
    metrics = (
        results,
        cost and Decimal(cost),
        Decimal(spent),
        None,
        date and time(date),
    )
    return account, name, None, None, None, clicks, views, kind, *metrics


TABLES = {
    "raw_accounts": [
        make_signup("a", "Female", 1, 1, "31-12-2007", "Pune", "1", "MH"),
        make_signup("b", "Male", 2, 1, "01-01-2008", "pune ", "1", "MH"),
        make_signup("c", None, 8, None, "01-01-2030", "Lagos", "x", "LA"),
        make_signup("d", None, None, None, "31-02-2001", "Pune", "1", None),
    ],
    "raw_profiles": [
        ("L#a", "BSc", "North", "Math", "India"),
        ("L#b", "BSc", "East", "Math", "India"),
        *[("L#c", None, "", "Math", "Nigeria")] * 2,
        ("L#d", "BSc", "North", "Math", "India"),
    ],
    "raw_applications": [
        *[("L#a", "O1", "C1", "2024-01-02", "10")] * 2,
        ("L#a", "O2", "C2", "2024-03-02", "20"),
        ("L#b", "O1", "C1", "2024-01-09", "20"),
        ("L#b", "O2", "C2", "2024-01-09", "10"),
        ("L#c", "O1", None, None, None),
        ("L#d", "O2", "c2", "2024-01-03", "10"),
        ("L#a", "O1", "C1", "soon", "10"),
    ],
    # C1 runs from 1 January to 1 February 2024, C2 starts in 2025, and C3 ends before it starts.
    "raw_cohorts": [
        ("H", "C1", "1704067200000", "1706745600000", "10"),
        ("H", "C2", "1735689600000", None, "20"),
        ("H", "C3", "1704067200000", "0", "0"),
        ("H", None, None, None, None),
    ],
    "raw_opportunities": [
        ("O1", "Data", "Course", "d", "q"),
        ("O2", "Fair", "Event", "f", "q"),
    ],
    "raw_campaigns": [
        *(report("spring", 10, 5, 2, 5, 10, f"2024-01-0{d}") for d in (1, 1, 2, 3)),
        report("SPRING", 10, 20, 0, None, 30, "2024-01-08"),
        report("autumn", 40, None, 4, 1, 20, "2024-01-08"),
        report("gift", 0, 2, None, None, -5, None, account=None, kind=None),
    ],
    "country_regions": [
        ("India", "Asia"),
        ("Nigeria", "Africa"),
        ("Kenya", "Africa"),
        ("Fiji", "Oceania"),
        ("Peru", "America"),
    ],
}

# For the largest results, only rows matching these filters have hand-computed expected values.
REPORT_FILTERS = {
    "learner_filter_cube": "unused_mask IN (11, 13, 15)",
    "missing_value_profile": "column_name IN ('gender', 'institution')",
    "value_frequencies": "column_name = 'city'",
    "value_shapes": "column_name = 'apply_date'",
    "imputation_impact": "column_name IN ('gender', 'assigned_cohort')",
}

EXPECTED = {
    "learner_kpis": [(6, 3, 2, 2, 3, 2)],
    "filtered_learner_kpis": [(3, 2, 2, 1, 2, 1)],
    "learners_by_country": [("INDIA", 2, 5, 2 / 3), ("NIGERIA", 1, 1, 1 / 3)],
    "underserved_regions": [
        (1, "America", 1, 0, 0),
        (2, "Oceania", 1, 0, 0),
        (3, "Africa", 2, 1, 1),
    ],
    "geography_drill_down": [
        (0, None, None, None, 3, 6, 2),
        (1, "INDIA", None, None, 2, 5, 2),
        (2, "INDIA", "MH", None, 2, 5, 2),
        (3, "INDIA", "MH", "PUNE", 2, 5, 2),
        (1, "NIGERIA", None, None, 1, 1, 1),
        (2, "NIGERIA", "LA", None, 1, 1, 1),
        (3, "NIGERIA", "LA", "LAGOS", 1, 1, 1),
    ],
    "learner_filter_cube": [
        (11, None, "FEMALE", None, None, 4, 2, 2),
        (11, None, "MALE", None, None, 2, 1, 1),
        (13, None, None, "COURSE", None, 4, 3, 3),
        (13, None, None, "EVENT", None, 2, 2, 2),
        (15, None, None, None, None, 6, 3, 3),
    ],
    "learner_demographics": [
        ("FEMALE", "BSC", "18-24", 1, 3, 3.0),
        ("FEMALE", "BSC", "UNKNOWN", 1, 1, 1.0),
        ("MALE", "BSC", "0-17", 1, 2, 2.0),
    ],
    "top_institutions_by_country": [
        ("INDIA", 1, "EAST", 1, 2),
        ("INDIA", 2, "NORTH", 1, 3),
    ],
    "learner_summary": [
        ("a", "INDIA", 3, 2, JAN_2, MAR_2, 20, "COURSE"),
        ("b", "INDIA", 2, 2, JAN_9, JAN_9, 20, "COURSE"),
        ("c", "NIGERIA", 1, 1, MAR_2, MAR_2, 10, "COURSE"),
    ],
    "average_cohort_size": [(6, 2, 80 / 6, 15.0)],
    "cohort_trend": [(2024, 1, 4, 40, 10, None, None), (2025, 1, 2, 40, 20, 0, 10)],
    "peak_year_decline": [(2024, 40, 2025, 40, 0, 0.0)],
    "cohort_utilization": [
        ("C1", 10, 3, 1, 2, 0.2),
        ("C2", 20, 2, 0, 2, 0.1),
        ("C3", 0, 0, 0, 0, None),
    ],
    "active_learners_by_month": [("COURSE", JANUARY, 3, 1), ("COURSE", FEBRUARY, 3, 1)],
    "opportunity_status_mix": [
        ("COURSE", "DATA", 10, 3, 2, 0.75, 0.75),
        ("COURSE", "DATA", 20, 1, 1, 0.25, 0.25),
        ("EVENT", "FAIR", 10, 1, 1, 0.5, 0.5),
        ("EVENT", "FAIR", 20, 1, 1, 0.5, 0.5),
    ],
    "monthly_application_trend": [
        ("COURSE", JANUARY, 3, 3, None, None),
        ("EVENT", JANUARY, 2, 2, None, None),
        ("EVENT", FEBRUARY, 0, 2, None, None),
        ("EVENT", MARCH, 1, 3, None, None),
    ],
    "median_apply_date_by_opportunity": [
        ("O1", 3, JAN_2, JAN_2, JAN_9),
        ("O2", 3, JAN_3, JAN_9, MAR_2),
        (None, 6, JAN_2, JAN_3, JAN_9),
    ],
    "opportunity_pairs": [("O1", "O2", 2, 3, 3, 8 / 9)],
    "opportunity_transitions": [("O1", "O2", 2, 1.0, 30.0)],
    "number_applications": [
        (1, "a", "O1", "C1", JAN_2, 10, 7),
        (2, "a", "O1", "C1", JAN_2, 10, 7),
        (3, "d", "O2", "c2", JAN_3, 10, 7),
        (4, "b", "O1", "C1", JAN_9, 20, 7),
        (5, "b", "O2", "C2", JAN_9, 10, 7),
        (6, "a", "O2", "C2", MAR_2, 20, 7),
        (7, "c", "O1", "C1", MAR_2, 10, 7),
    ],
    "signup_conversion": [(JANUARY, 3, 3, 2, 1, 86_400)],
    "learner_retention": [(JANUARY, 0, 3, 1.0), (JANUARY, 2, 1, 1 / 3)],
    "campaign_timing": [
        (JANUARY, 30, 30, 2, 3, 2, 15.0),
        (day("2024-01-08"), 50, 50, 1, 2, 0, 50.0),
        (day("2024-02-26"), 0, 0, 0, 1, 0, None),
        (day("2024-12-30"), 0, 0, 0, 0, 1, None),
    ],
    "campaign_kpis": [(6, 75, 80, 44, 10)],
    "top_campaigns": [
        (1, "Autumn", 40, 7, 20),
        (2, "Spring", 40, 35, 60),
        (3, "Gift", 0, 2, -5),
    ],
    "click_to_view_funnel": [
        (False, "Autumn", 40, 7, 33, 0.175, 0.825),
        (False, "Gift", 0, 2, -2, None, None),
        (False, "Spring", 40, 35, 5, 0.875, 0.125),
        (True, None, 80, 44, 36, 0.55, 0.45),
    ],
    "campaign_cost_efficiency": [
        ("Autumn", "Lead", 20, 40, 4, 0.5, 5.0, 0.2),
        ("Gift", None, -5, 0, None, None, None, None),
        ("Spring", "Lead", 60, 40, 6, 1.5, 10.0, 0.1),
    ],
    "campaign_drill_down": [
        (0, None, None, None, 6, 75, 80, 44),
        (1, "main", None, None, 5, 80, 80, 42),
        (2, "main", "Autumn", None, 1, 20, 40, 7),
        (3, "main", "Autumn", JANUARY, 1, 20, 40, 7),
        (2, "main", "Spring", None, 4, 60, 40, 35),
        (3, "main", "Spring", JANUARY, 4, 60, 40, 35),
        (1, None, None, None, 1, -5, 0, 2),
        (2, None, "Gift", None, 1, -5, 0, 2),
        (3, None, "Gift", None, 1, -5, 0, 2),
    ],
    "campaign_benchmark": [
        ("Lead", "Autumn", 5, 2, 1, 5, False),
        ("Lead", "Spring", 10, 2, 2, 5, False),
    ],
    "campaign_cost_spikes": [("main", "Spring", day("2024-01-08"), 3, 3.0, 1.0)],
    "campaign_duplicate_rows": [(*TABLES["raw_campaigns"][0], 2)],
    "campaign_metric_audit": [("main", 6, 1, 0, 1, 1), (None, 1, 1, 1, 0, 0)],
    "key_violations": [("raw_cohorts", None, 1, 1), ("raw_profiles", "c", 2, 1)],
    "conversion_failures": [
        ("raw_accounts", "birthdate", "31-02-2001", 1),
        ("raw_applications", "apply_date", "soon", 1),
    ],
    "missing_value_profile": [
        ("raw_accounts", "gender", 4, 2, 0, 0, 2, 2),
        ("raw_profiles", "institution", 5, 0, 2, 0, 3, 2),
    ],
    "value_frequencies": [
        ("raw_accounts", "city", 1, "Pune", 2, 0.5),
        ("raw_accounts", "city", 2, "Lagos", 1, 0.25),
        ("raw_accounts", "city", 3, "pune ", 1, 0.25),
    ],
    "value_shapes": [
        ("raw_applications", "apply_date", "9999-99-99", 6, "2024-01-02"),
        ("raw_applications", "apply_date", "AAAA", 1, "soon"),
    ],
    "spelling_variants": [("city", "PUNE", 2, 3, "Pune", 2)],
    "join_loss_audit": [
        (True, True, True, True, 6, 6 / 7),
        (False, True, False, True, 1, 1 / 7),
    ],
    "orphan_keys": [
        ("application_account", "d", 1, False),
        ("application_cohort", "c2", 1, True),
        ("profile_account", "d", 1, False),
    ],
    "repeated_applications": [("a", "O1", 2, 1, 1, JAN_2, JAN_2)],
    "date_consistency_audit": [
        ("modified_before_created", 2, 1),
        ("born_after_signup", 3, 1),
        ("ends_before_start", 2, 1),
        ("applied_before_signup", 5, 0),
        ("applied_after_end", 3, 0),
    ],
    "imputation_impact": [
        ("gender", "FEMALE", 4, 2, 1, 0.5, 0.75),
        ("assigned_cohort", "C1", 8, 1, 4, 4 / 7, 5 / 8),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Submit all queries to a thread pool, since a single query leaves most cores idle."""
    source = write_source(tmp_path_factory.mktemp("worked"), **TABLES)
    queries = all_queries()

    def run_query(name):
        return rows(
            queries[name](spark, source).filter(REPORT_FILTERS.get(name, "true"))
        )

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
