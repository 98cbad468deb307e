"""Models beat their baselines on holdout data, avoid data leakage, and handle edge cases."""

import datetime
import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyloom.models import queries
from studyloom.models.forecast import forecast_applications
from studyloom.models.lift import campaign_lift_on_applications
from studyloom.models.predictions import (
    predict_application_status,
    predict_landing_page_views,
)
from studyloom.models.queries import FORECAST_CUTOFF, TRAINING_CUTOFF
from studyloom.models.segments import learner_segments
from studyloom.models.suggestions import recommend_opportunities
from studyloom.plans.source import Source
from studyloom.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    create_df,
    sort_records,
    rows,
    run_sql,
    select_from,
)

BEFORE_ALL_DATA = datetime.date(2000, 1, 1)


def load_baskets(source, operator):
    """Return each learner's opportunities before (``<``) or on or after (``>=``) the cutoff."""
    columns = "enrollment_id, opportunity_id"
    condition = f"WHERE enrollment_id <> '' AND NOT date_filled AND apply_date {operator} '{TRAINING_CUTOFF}'"
    baskets = defaultdict(set)
    for learner, item in select_from(source, "listed_applications", columns, condition):
        baskets[learner].add(item)
    return baskets


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_applications,
        queries.recommend_opportunities,
        queries.predict_application_status,
        queries.predict_landing_page_views,
        queries.learner_segments,
        queries.campaign_lift_on_applications,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_source, query):
    assert rows(query(spark, empty_source)) == []


def test_forecast_beats_prior_year_mean_baseline(spark, large_source):
    columns = "category, date_trunc('week', apply_date)::DATE"
    records = select_from(
        large_source, "listed_applications", columns, "WHERE NOT date_filled"
    )
    weekly = Counter(records)
    categories = {category for category, week in weekly if week < FORECAST_CUTOFF}
    weeks = [
        FORECAST_CUTOFF + datetime.timedelta(weeks=offset) for offset in range(-52, 26)
    ]
    means = {
        cat: np.mean([weekly[cat, week] for week in weeks[:52]]) for cat in categories
    }

    result = rows(queries.forecast_applications(spark, large_source))
    assert [row[:3] for row in result] == sort_records(
        (category, week, weekly[category, week])
        for category in categories
        for week in weeks[52:]
    )
    error = sum(abs(actual - forecast) for _, _, actual, forecast in result)
    assert error < sum(
        abs(actual - means[category]) for category, _, actual, _ in result
    )


def test_forecast_ignores_applications_after_cutoff(spark, awkward_source):
    tables = Source(spark, awkward_source)
    cutoff = datetime.date(2025, 1, 6)
    applications = tables.applications()
    forecasts = [
        rows(
            forecast_applications(df, tables.opportunities(), cutoff, weeks=60).drop(
                "actual"
            )
        )
        for df in (applications, applications.filter(F.col("apply_date") < cutoff))
    ]
    assert_same_rows(*forecasts)
    assert forecasts[0] and all(
        0 <= forecast < math.inf for _, _, forecast in forecasts[0]
    )


def test_recommendations_beat_popularity_baseline(spark, large_source):
    train = load_baskets(large_source, "<")
    holdout = load_baskets(large_source, ">=")
    item_counts = Counter(item for basket in train.values() for item in basket)
    popular = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    baseline = sum(
        not holdout[learner].isdisjoint(
            [item for item in popular if item not in basket][:5]
        )
        for learner, basket in train.items()
    )
    result = rows(queries.recommend_opportunities(spark, large_source))
    hits = {learner for learner, _, item, _ in result if item in holdout[learner]}
    assert len(hits) >= 1.1 * baseline


def test_recommendations_match_brute_force_scoring(spark, awkward_source):
    train = load_baskets(awkward_source, "<")
    catalogue = set().union(*train.values())
    audience = {
        item: {key for key, basket in train.items() if item in basket}
        for item in catalogue
    }
    expected = []
    for learner, basket in train.items():
        groups = [set(train), *(audience[item] for item in basket)]
        scored = [
            (max(len(group & audience[item]) / len(group) for group in groups), item)
            for item in catalogue - basket
        ]
        top_items = enumerate(sorted(scored, reverse=True)[:5], start=1)
        expected += [(learner, rank, item, score) for rank, (score, item) in top_items]
    assert_same_rows(
        rows(queries.recommend_opportunities(spark, awkward_source)), expected
    )


def test_predicted_statuses_beat_majority_class_baseline(spark, large_source):
    profile_ids = {
        key for (key,) in select_from(large_source, "clean_profiles", "learner_id")
    }
    columns = (
        "enrollment_id, opportunity_id, apply_date, if(status_filled, NULL, status)"
    )
    training, holdout = Counter(), []
    for row in select_from(
        large_source, "listed_applications", columns, "WHERE NOT date_filled"
    ):
        learner, _, applied_at, status = row
        if (
            learner in profile_ids
            and status is not None
            and applied_at.date() < TRAINING_CUTOFF
        ):
            training[status] += 1
        elif learner in profile_ids:
            holdout.append(row)

    result = rows(queries.predict_application_status(spark, large_source))
    assert [row[:4] for row in result] == sort_records(holdout)
    assert all(
        status in training and 0 < confidence <= 1 for *_, status, confidence in result
    )
    actual, predicted = np.array([row[3:5] for row in result if row[3] is not None]).T
    assert (
        np.mean(actual == predicted)
        >= np.mean(actual == training.most_common(1)[0][0]) + 0.03
    )


def test_predicted_statuses_depend_on_training_rows_only(spark, awkward_source):
    tables = Source(spark, awkward_source).learner_tables()

    def predict(applications, cutoff=TRAINING_CUTOFF):
        dimensions = tables.profiles, tables.opportunities
        result = predict_application_status(applications, *dimensions, cutoff)
        return rows(result.drop("stated_status"))

    is_holdout = F.col("status_filled") | (F.col("apply_date") >= TRAINING_CUTOFF)
    perturbed_status = F.when(is_holdout, 99).otherwise(F.col("status"))
    perturbed_df = tables.applications.withColumn("status", perturbed_status)
    baseline = predict(tables.applications)
    assert predict(perturbed_df) == baseline
    assert baseline and all(None not in row for row in baseline)
    assert {row[-2:] for row in predict(perturbed_df, BEFORE_ALL_DATA)} == {
        (None, None)
    }


def test_predicted_views_beat_mean_baseline(spark, large_source):
    is_train = f"landing_page_views NOTNULL AND reporting_starts < '{TRAINING_CUTOFF}'"
    _, [(mean, holdout_count)] = run_sql(
        large_source,
        f"""
        SELECT avg(landing_page_views) FILTER ({is_train}), count(*) FILTER (({is_train}) IS NOT TRUE)
        FROM (SELECT DISTINCT * FROM raw_campaigns WHERE outbound_clicks NOTNULL)
        """,
    )
    result = rows(queries.predict_landing_page_views(spark, large_source))
    assert len(result) == holdout_count
    views, predicted = np.array([row[-2:] for row in result if row[-2] is not None]).T
    assert np.abs(views - predicted).mean() <= 0.3 * np.abs(views - mean).mean()


def test_predicted_views_depend_on_training_rows_only(spark, awkward_source):
    raw = Source(spark, awkward_source).raw("raw_campaigns")

    def predict(campaigns, cutoff=TRAINING_CUTOFF):
        return rows(
            predict_landing_page_views(campaigns, cutoff).drop("landing_page_views")
        )

    cutoff = datetime.date(2024, 2, 1)
    views = F.col("landing_page_views")
    perturbed_views = F.when(F.col("reporting_starts") < cutoff, views).otherwise(
        views - 1000
    )
    baseline = predict(raw, cutoff)
    assert (
        predict(raw.withColumn("landing_page_views", perturbed_views), cutoff)
        == baseline
    )
    assert baseline and all(0 <= row[-1] < math.inf for row in baseline)
    assert {row[-1] for row in predict(raw, BEFORE_ALL_DATA)} == {None}


@pytest.mark.parametrize("source", ["sample_source", "awkward_source"])
def test_segments_halve_variance_and_report_centroid_distances(spark, request, source):
    source_dir = request.getfixturevalue(source)
    counts = Counter(select_from(source_dir, "master_rows", "learner_id, category"))
    learners, categories = (sorted(set(column)) for column in zip(*counts, strict=True))
    count_matrix = np.array(
        [[counts[learner, cat] for cat in categories] for learner in learners]
    )
    shares = count_matrix / count_matrix.sum(axis=1, keepdims=True)

    result = rows(queries.learner_segments(spark, source_dir))
    keys, applications, segments, distances = map(np.array, zip(*result, strict=True))
    assert list(keys) == learners
    assert list(applications) == list(count_matrix.sum(axis=1))
    assert set(segments) <= set(range(6))
    assert len(set(zip(map(tuple, shares), segments, strict=True))) == len(
        set(map(tuple, shares))
    )
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in segments]
    )
    assert distances == pytest.approx(
        np.linalg.norm(shares - centroids, axis=1), abs=1e-6
    )
    assert np.sum(distances**2) <= np.sum((shares - shares.mean(axis=0)) ** 2) / 2


def test_learners_with_identical_category_shares_form_one_segment(spark):
    records = [("a", "X"), ("b", "X"), ("b", "X")]
    master = create_df(spark, records, "learner_id string, category string")
    assert rows(learner_segments(master)) == [("a", 1, 0, 0.0), ("b", 2, 0, 0.0)]


def test_lift_recovers_simulated_effect_despite_seasonality(spark):
    rng = random.Random(8)
    reports = []
    signups = []
    applications = []
    for offset in range(730):
        day = datetime.datetime(2023, 1, 1) + datetime.timedelta(days=offset)
        season = 1 + day.month % 4
        reports.append(("ads", day, Decimal(10), 50 * season + rng.randrange(200)))
        lagged = zip(
            reversed(reports), (0.5, 0.25, 0.125, 0.0625, 0.0625), strict=False
        )
        exposure = sum(report[-1] * weight for report, weight in lagged)
        signups += [(day,)] * (10 * season + rng.randrange(5))
        applications += [(day, False)] * round(
            10 * season + 0.1 * exposure + rng.randrange(5)
        )
    applications += [(day, True)] * 500
    columns = "reporting_starts timestamp_ntz, amount_spent decimal(28,10), outbound_clicks int"
    [lift] = campaign_lift_on_applications(
        create_df(spark, reports, f"campaign_name string, {columns}"),
        create_df(spark, [*signups, (None,)], "user_create_date timestamp_ntz"),
        create_df(spark, applications, "apply_date timestamp_ntz, date_filled boolean"),
    ).collect()
    true_lift = 0.1 * lift.outbound_clicks
    assert lift.extra_applications == pytest.approx(true_lift, rel=0.1)
    assert abs(lift.extra_applications - true_lift) < lift.extra_applications_margin
    assert abs(lift.extra_signups) < lift.extra_signups_margin
    assert lift.cost_per_extra_application == pytest.approx(7300 / true_lift, rel=0.1)


def test_lift_distinguishes_effective_campaign_from_ineffective_and_sparse_ones(spark):
    rng = random.Random(8)
    start = datetime.datetime(2023, 1, 1)
    reports = [("thin", start, Decimal(1), 3)]
    applications = []
    good_clicks = []
    for offset in range(730):
        day = start + datetime.timedelta(days=offset)
        season = 1 + offset // 91 % 4
        good_clicks.append(50 * season + rng.randrange(200))
        # The ineffective campaign's daily clicks are correlated with the effective campaign's.
        idle_clicks = good_clicks[-1] // 2 + rng.randrange(200)
        reports += [
            ("good", day, Decimal(10), good_clicks[-1]),
            ("idle", day, Decimal(10), idle_clicks),
        ]
        lagged = zip(reversed(good_clicks), (0, 0.1, 0.2, 0.3, 0.3, 0.1), strict=False)
        exposure = sum(clicks * weight for clicks, weight in lagged)
        applications += [(day, False)] * round(
            day.month + 0.1 * exposure + rng.randrange(5)
        )
    columns = "reporting_starts timestamp_ntz, amount_spent decimal(28,10), outbound_clicks int"
    effective, ineffective, sparse = sorted(
        campaign_lift_on_applications(
            create_df(spark, reports, f"campaign_name string, {columns}"),
            create_df(spark, [], "user_create_date timestamp_ntz"),
            create_df(
                spark, applications, "apply_date timestamp_ntz, date_filled boolean"
            ),
        ).collect()
    )
    true_lift = 0.1 * effective.outbound_clicks
    assert (
        abs(effective.extra_applications - true_lift)
        < effective.extra_applications_margin
        < 0.2 * true_lift
    )
    assert (
        abs(ineffective.extra_applications)
        < ineffective.extra_applications_margin
        < 0.2 * true_lift
    )
    assert abs(sparse.extra_applications) < sparse.extra_applications_margin
    assert effective.cost_per_extra_application == pytest.approx(
        7300 / true_lift, rel=0.1
    )
    assert (
        ineffective.cost_per_extra_application
        is sparse.cost_per_extra_application
        is None
    )


def test_recommends_remaining_items_when_basket_covers_most_of_catalogue(spark):
    items = [f"O{i:03}" for i in range(300)]
    baskets = {"keen": items[3:], "other": items[:4], "third": items[2:4]}
    day = datetime.datetime(2024, 1, 1)
    records = [
        (learner, item, day, False)
        for learner, basket in baskets.items()
        for item in basket
    ]
    schema = "enrollment_id string, learner_id string, apply_date timestamp, date_filled boolean"
    catalogue = create_df(
        spark, zip(items, items), "opportunity_id string, category string"
    )
    result = recommend_opportunities(
        create_df(spark, records, schema), catalogue, TRAINING_CUTOFF
    )
    assert rows(result.filter("enrollment_id = 'keen'")) == [
        ("keen", 1, "O002", 2 / 3),
        ("keen", 2, "O001", 1 / 3),
        ("keen", 3, "O000", 1 / 3),
    ]


def get_recommendations(spark, baskets):
    day = datetime.datetime(2024, 1, 1)
    items = set().union(*baskets.values())
    records = [
        (learner, item, day, False)
        for learner, basket in baskets.items()
        for item in basket
    ]
    schema = "enrollment_id string, learner_id string, apply_date timestamp, date_filled boolean"
    catalogue = create_df(
        spark, zip(items, items), "opportunity_id string, category string"
    )
    return recommend_opportunities(
        create_df(spark, records, schema), catalogue, TRAINING_CUTOFF
    )


def test_recommends_top_items_for_any_basket_size_without_broadcasts(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = [f"O{i}" for i in range(280)]
    baskets = {
        f"u{size}": set(items[:size]) for size in (1, 2, 16, 17, 21, 256, 257, 261, 280)
    }
    audience = {
        item: {key for key, basket in baskets.items() if item in basket}
        for item in items
    }
    expected = []
    for learner, basket in baskets.items():
        groups = [set(baskets), *(audience[item] for item in basket)]
        scored = [
            (max(len(group & audience[item]) / len(group) for group in groups), item)
            for item in set(items) - basket
        ]
        top_items = enumerate(sorted(scored, reverse=True)[:5], start=1)
        expected += [(learner, rank, item, score) for rank, (score, item) in top_items]
    assert_same_rows(rows(get_recommendations(spark, baskets)), expected)


def test_candidates_for_small_baskets_are_not_materialized(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("studyloom.models.suggestions.materialize", materialize_spy)
    baskets = {"".join(basket): basket for basket in combinations("ABCDEFGHIJKL", 4)}
    assert (
        get_recommendations(spark, baskets).count()
        == max(row_counts)
        == 5 * len(baskets)
    )
