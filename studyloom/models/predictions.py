"""Per-row predictions of missing values, as an improvement on global mode or mean imputation."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.functions.text import normalize_case
from studyloom.models.backoff import with_backoff_estimate
from studyloom.operators.filters import keep_not_null
from studyloom.operators.statistics import most_frequent, sums, value_counts
from studyloom.plans.applications import (
    join_opportunity_category,
    join_applicants,
    drop_imputed_dates,
)
from studyloom.sources.scratch import materialize

STATUS_LEVELS = (
    ("opportunity_id", "degree"),
    ("opportunity_id",),
    ("category", "degree"),
    ("category",),
)
VIEW_RATE_LEVELS = (("result_kind", "campaign"), ("result_kind",))


def predict_application_status(
    applications: DataFrame,
    profiles: DataFrame,
    opportunities: DataFrame,
    cutoff: datetime.date,
) -> DataFrame:
    """Predict the status of applications that are missing one or were made on or after ``cutoff``.

    The prediction is the most frequent historical status for the opportunity and degree, backing
    off to a broader group when support is low. ``confidence`` is that status's share of the group.
    """
    df = join_opportunity_category(drop_imputed_dates(applications), opportunities)
    df = join_applicants(df, profiles, "learner_id")
    stated_status = F.when(~F.col("status_filled"), F.col("status")).alias(
        "stated_status"
    )
    features = ["opportunity_id", "category", "degree"]
    df = materialize(df.select("enrollment_id", "apply_date", stated_status, *features))
    is_training_row = F.isnotnull("stated_status") & (F.col("apply_date") < cutoff)
    training_counts = materialize(
        value_counts(df.filter(is_training_row), [*features, "stated_status"])
    )

    def estimate_status(group_columns: Sequence[str]) -> DataFrame:
        estimate = F.struct(
            most_frequent(F.col("stated_status")).alias("predicted_status"),
            safe_divide(F.max("row_count"), F.sum("row_count")).alias("confidence"),
        ).alias("estimate")
        status_counts = training_counts.groupBy(*group_columns, "stated_status").agg(
            *sums("row_count")
        )
        return status_counts.groupBy(*group_columns).agg(
            estimate, F.sum("row_count").alias("support")
        )

    scored = with_backoff_estimate(
        df.filter(~is_training_row), STATUS_LEVELS, estimate_status
    )
    return scored.select(
        "enrollment_id", "opportunity_id", "apply_date", "stated_status", "estimate.*"
    )


def predict_landing_page_views(
    raw_campaigns: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Predict views for distinct report rows that are missing them or not dated before ``cutoff``.

    The prediction is the row's clicks times the historical views per click for its campaign and
    result type, backing off to a broader group when support is low. Rows with null clicks are
    excluded.
    """
    features = {
        "result_kind": normalize_case(F.col("result_type")),
        "campaign": normalize_case(F.col("campaign_name")),
    }
    df = (
        keep_not_null(raw_campaigns, "outbound_clicks").distinct().withColumns(features)
    )
    is_before_cutoff = F.coalesce(F.col("reporting_starts") < cutoff, F.lit(False))
    is_training_row = F.isnotnull("landing_page_views") & is_before_cutoff
    aggregates = [
        *sums("landing_page_views", "outbound_clicks"),
        F.count("*").alias("support"),
    ]
    training_totals = materialize(
        df.filter(is_training_row).groupBy(*features).agg(*aggregates)
    )

    def estimate_view_rate(group_columns: Sequence[str]) -> DataFrame:
        clicks = F.sum("outbound_clicks")
        rate = F.when(clicks == 0, 0.0).otherwise(
            safe_divide(F.sum("landing_page_views"), clicks)
        )
        return training_totals.groupBy(*group_columns).agg(
            rate.alias("estimate"), *sums("support")
        )

    scored = with_backoff_estimate(
        df.filter(~is_training_row), VIEW_RATE_LEVELS, estimate_view_rate
    )
    views = F.col("estimate") * F.col("outbound_clicks")
    return scored.select(
        "ad_account_name",
        "campaign_name",
        "result_type",
        "reporting_starts",
        "outbound_clicks",
        "landing_page_views",
        F.when(views <= 0, 0.0).otherwise(views).alias("predicted_views"),
    )
