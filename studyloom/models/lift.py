"""Estimate the incremental sign-ups and applications caused by each campaign.

No record links a learner to an ad, so the effect can only be inferred from timing. Growth and the
academic calendar drive both advertising and demand, and a naive correlation would attribute all of
that to the ads. Days are therefore compared only with the same weekday in the same month. This is
an observational estimate: any other confounder that varies from week to week still biases it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.functions.dates import truncate_to_month
from studyloom.operators.filters import keep_not_null
from studyloom.operators.joins import attach_statistics, lookup_join
from studyloom.operators.projection import union_all
from studyloom.operators.skew import salted_lookup_join
from studyloom.operators.statistics import sum_or_zero, sums
from studyloom.plans.applications import drop_imputed_dates
from studyloom.sources.scratch import materialize

OUTCOMES = ("signups", "applications")
# Attribution window in days, including the day of the click. Each lag has its own coefficient.
EFFECT_DAYS = 7
# Half-width of a 95% confidence interval, in standard errors.
CONFIDENCE_Z_SCORE = 1.96

_LAG_COLUMNS = tuple(f"clicks_{lag}" for lag in range(EFFECT_DAYS))


def campaign_lift_on_applications(
    campaigns: DataFrame, accounts: DataFrame, applications: DataFrame
) -> DataFrame:
    """Estimate the incremental sign-ups and applications caused by each campaign's clicks.

    Each outcome is regressed on the campaign's lagged clicks, controlling for those of all other
    campaigns. When a campaign's estimate is noisy, its effect per click is shrunk towards the
    pooled effect and its margin widens to the between-campaign variation. Margins are for 95%
    confidence intervals. ``cost_per_extra_application`` is null unless the interval is above zero.
    """
    metric_sums = sums("amount_spent", "outbound_clicks")
    report_day = F.to_date("reporting_starts").alias("day")
    campaign_days = materialize(
        campaigns.groupBy("campaign_name", report_day).agg(*metric_sums)
    )
    lagged_clicks = materialize(_build_lagged_clicks(campaign_days))
    campaign_effects, pooled_effects = _estimate_effects_per_click(
        lagged_clicks, _compute_daily_deviations(lagged_clicks, accounts, applications)
    )

    totals = campaign_days.groupBy("campaign_name").agg(*metric_sums)
    estimates = lookup_join(
        totals, campaign_effects, ["campaign_name"], "left", match_nulls=True
    )
    lifts = attach_statistics(estimates, pooled_effects).select(
        *totals.columns,
        *(
            column
            for outcome in OUTCOMES
            for column in _estimate_shrunken_lift(outcome)
        ),
    )
    is_significant = F.col("extra_applications") > F.col("extra_applications_margin")
    cost = F.when(is_significant, safe_divide("amount_spent", "extra_applications"))
    return lifts.withColumn("cost_per_extra_application", cost)


def _build_lagged_clicks(campaign_days: DataFrame) -> DataFrame:
    """Return one row per campaign and day, with a click count column for each lag."""
    lags = F.explode(F.sequence(F.lit(0), F.lit(EFFECT_DAYS - 1))).alias("delay")
    clicks_by_lag = (
        sum_or_zero(F.when(F.col("delay") == lag, F.col("outbound_clicks"))).alias(name)
        for lag, name in enumerate(_LAG_COLUMNS)
    )
    exploded = keep_not_null(campaign_days, "day").select("*", lags)
    return exploded.groupBy(
        "campaign_name", F.date_add("day", "delay").alias("day")
    ).agg(*clicks_by_lag)


def _compute_daily_deviations(
    lagged_clicks: DataFrame, accounts: DataFrame, applications: DataFrame
) -> DataFrame:
    """Subtract the ``cell`` mean from the totals of every day in the months with any event.

    A ``cell`` is one weekday of one month, and ``peers`` is its number of days. Days before the
    first or after the last recorded outcome are excluded, since their outcomes are unknown, not 0.
    """
    signup_events = accounts.select(
        F.to_date("user_create_date").alias("day"), F.lit(1).alias("signups")
    )
    application_events = drop_imputed_dates(applications).select(
        F.to_date("apply_date").alias("day"), F.lit(1).alias("applications")
    )
    metric_columns = (*_LAG_COLUMNS, *OUTCOMES)
    metric_sums = [sum_or_zero(name).alias(name) for name in metric_columns]
    events = keep_not_null(
        union_all([lagged_clicks, signup_events, application_events]), "day"
    )
    event_days = materialize(events.groupBy("day").agg(*metric_sums))
    months = event_days.select(truncate_to_month("day").alias("month")).distinct()
    date_spine = months.select(
        F.explode(F.sequence("month", F.last_day("month"))).alias("day")
    )
    outcome_days = event_days.filter(F.greatest(*OUTCOMES) > 0)
    start_date, end_date = (
        outcome_days.select(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    daily_totals = union_all([event_days, date_spine]).groupBy("day").agg(*metric_sums)
    daily_totals = daily_totals.filter(F.col("day").between(start_date, end_date))

    cell_id = F.unix_date(truncate_to_month("day")) + F.dayofweek("day")
    cell_window = Window.partitionBy("cell")
    deviations = F.array(
        *(F.col(name) - F.avg(name).over(cell_window) for name in metric_columns)
    )
    columns = [
        "day",
        "cell",
        F.count("*").over(cell_window).alias("peers"),
        deviations.alias("totals"),
    ]
    return materialize(daily_totals.withColumn("cell", cell_id).select(*columns))


def _estimate_effects_per_click(
    lagged_clicks: DataFrame, daily_deviations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the per-campaign effects with their variances, and one row of pooled estimates.

    The cross products of the demeaned daily totals are shared by all campaigns, so a campaign's
    regression needs only one row for each day on which it has lagged clicks.
    """
    num_lags = EFFECT_DAYS
    num_metrics = EFFECT_DAYS + len(OUTCOMES)
    deviations = F.col("totals")
    cross_products = F.array(
        *(
            sum_or_zero(deviations[i] * deviations[j])
            for i, j in np.ndindex(num_metrics, num_metrics)
        )
    )
    cross_products, degrees_of_freedom = daily_deviations.select(
        cross_products, sum_or_zero(1 - 1 / F.col("peers"))
    ).first()
    shared_products = np.reshape(cross_products, (num_metrics, num_metrics))
    stat_columns = [
        f"{stat}_{outcome}" for stat in ("effect", "variance") for outcome in OUTCOMES
    ]

    # These functions are nested so they are pickled by value and executors don't need this package.
    def fit_ols(cross_products: np.ndarray) -> list[float | None]:
        """Return sums of the first ``num_lags`` slopes and their variances; None if inestimable."""
        num_features = len(cross_products) - len(OUTCOMES)
        gram = cross_products[:num_features, :num_features]
        moments = cross_products[:num_features, num_features:]
        gram_pinv = np.linalg.pinv(gram, 1e-11, hermitian=True)
        lag_mask = np.arange(num_features) < num_lags
        residual_dof = degrees_of_freedom - np.trace(gram_pinv @ gram)
        if residual_dof < 1 or not np.allclose(
            gram @ gram_pinv @ lag_mask, lag_mask, atol=1e-3
        ):
            return [None] * len(stat_columns)
        slopes = gram_pinv @ moments
        rss = np.abs(
            np.diag(cross_products[num_features:, num_features:] - moments.T @ slopes)
        )
        return [
            *map(float, lag_mask @ slopes),
            *map(float, lag_mask @ gram_pinv @ lag_mask * rss / residual_dof),
        ]

    def fit_campaign(table: pa.Table) -> pa.Table:
        clicks = np.column_stack([table[name] for name in _LAG_COLUMNS]).astype(float)
        demeaned_totals = (
            table["totals"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_metrics)
        )
        cells, cell_indices = np.unique(table["cell"], return_inverse=True)
        cell_sums = np.zeros((len(cells), num_lags))
        np.add.at(
            cell_sums,
            cell_indices,
            clicks / np.sqrt(table["peers"].to_numpy())[:, None],
        )
        campaign_products = clicks.T @ clicks - cell_sums.T @ cell_sums
        mixed_products = clicks.T @ demeaned_totals
        # Subtract this campaign's clicks from the totals to get the other campaigns' clicks.
        control_transform = np.eye(num_lags + num_metrics)
        control_transform[num_lags : 2 * num_lags, :num_lags] = -np.eye(num_lags)
        cross_products = (
            control_transform
            @ np.block(
                [
                    [campaign_products, mixed_products],
                    [mixed_products.T, shared_products],
                ]
            )
            @ control_transform.T
        )
        stat_arrays = [
            pa.array([stat], pa.float64()) for stat in fit_ols(cross_products)
        ]
        return pa.table(
            [table["campaign_name"][:1], *stat_arrays],
            names=["campaign_name", *stat_columns],
        )

    output_schema = ", ".join(
        ["campaign_name string", *(f"{name} double" for name in stat_columns)]
    )
    campaign_days = salted_lookup_join(
        lagged_clicks, daily_deviations, "day", spread_by=["campaign_name"]
    )
    campaign_effects = materialize(
        campaign_days.groupBy("campaign_name").applyInArrow(fit_campaign, output_schema)
    )
    pooled_stats = dict(zip(stat_columns, fit_ols(shared_products), strict=True))
    return campaign_effects, campaign_effects.agg(
        *(
            column
            for outcome in OUTCOMES
            for column in _estimate_prior(outcome, pooled_stats)
        )
    )


def _estimate_prior(
    outcome: str, pooled_stats: dict[str, float | None]
) -> tuple[Column, Column]:
    """Return the pooled effect and the between-campaign variance of the true effects.

    That variance is the variation of the estimates in excess of their sampling error. It has a
    floor so that a zero effect remains plausible for a campaign with no evidence of its own.
    """
    pooled_effect, pooled_variance = (
        F.lit(pooled_stats[f"{stat}_{outcome}"]).cast("double")
        for stat in ("effect", "variance")
    )
    precision = safe_divide(F.lit(1), f"variance_{outcome}")
    excess_dispersion = F.sum(
        (F.col(f"effect_{outcome}") - pooled_effect) ** 2 * precision - 1
    )
    prior_variance = F.greatest(
        safe_divide(excess_dispersion, F.sum(precision)),
        pooled_effect * pooled_effect + pooled_variance,
    )
    return pooled_effect.alias(f"pooled_{outcome}"), prior_variance.alias(
        f"spread_{outcome}"
    )


def _estimate_shrunken_lift(outcome: str) -> tuple[Column, Column]:
    campaign_effect, variance, pooled_effect, prior_variance = (
        F.col(f"{stat}_{outcome}")
        for stat in ("effect", "variance", "pooled", "spread")
    )
    clicks = F.col("outbound_clicks")
    campaign_weight = F.coalesce(
        safe_divide(prior_variance, prior_variance + variance), F.lit(0.0)
    )
    effect = pooled_effect + campaign_weight * (
        F.coalesce(campaign_effect, pooled_effect) - pooled_effect
    )
    margin = (
        CONFIDENCE_Z_SCORE
        * F.sqrt(prior_variance * (1 - campaign_weight))
        * F.abs(clicks)
    )
    return (effect * clicks).alias(f"extra_{outcome}"), margin.alias(
        f"extra_{outcome}_margin"
    )
