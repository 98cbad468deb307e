"""Weekly application forecasts from a recent level, a damped trend and yearly seasonality."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.operators.joins import lookup_join
from studyloom.operators.statistics import sum_or_zero
from studyloom.plans.applications import join_opportunity_category, drop_imputed_dates
from studyloom.sources.scratch import materialize

WEEKS_PER_YEAR = 52
# The level is measured over the last quarter, and the trend against the quarter before it.
LEVEL_WEEKS = 13
# Fraction of the trend retained from one week to the next.
DAMPING = 0.9
# Additive smoothing for ratios of counts, so low volumes create no spurious seasonality or trend.
PRIOR_APPLICATIONS = 100


def forecast_applications(
    applications: DataFrame,
    opportunities: DataFrame,
    cutoff: datetime.date,
    weeks: int = 26,
) -> DataFrame:
    """Return forecast and actual applications per category for ``weeks`` weeks from ``cutoff``.

    The model is fitted only on applications before ``cutoff``. All categories share one seasonal
    index, since they follow the same academic calendar and most are too small to fit their own.
    """
    week = F.col("week")
    categorized = join_opportunity_category(
        drop_imputed_dates(applications), opportunities
    )
    week_number = (
        F.floor(F.datediff("apply_date", F.lit(cutoff)) / 7).cast("int").alias("week")
    )
    weekly_counts = materialize(
        categorized.groupBy("category", week_number).agg(F.count("*").alias("actual"))
    )
    history = weekly_counts.filter(week < 0)

    seasonal_index = _seasonal_index(history)
    deseasonalized = F.col("actual") / seasonal_index
    quarter = F.floor(week / LEVEL_WEEKS)
    levels = history.groupBy("category").agg(
        sum_or_zero(F.when(quarter == -1, deseasonalized)).alias("last"),
        sum_or_zero(F.when(quarter == -2, deseasonalized)).alias("before"),
    )
    growth = (F.col("last") + PRIOR_APPLICATIONS) / (
        F.col("before") + PRIOR_APPLICATIONS
    )
    weeks_ahead = week + (LEVEL_WEEKS + 1) / 2
    damped_weeks = (1 - F.pow(F.lit(DAMPING), weeks_ahead)) / (1 - DAMPING)
    forecast = (
        F.col("last")
        / LEVEL_WEEKS
        * F.pow(growth, damped_weeks / LEVEL_WEEKS)
        * seasonal_index
    )

    horizon = levels.withColumn("week", F.explode(F.lit(list(range(weeks)))))
    return lookup_join(horizon, weekly_counts, ["category", "week"], "left").select(
        "category",
        F.date_add(F.lit(cutoff), week * 7).alias("week_start"),
        F.coalesce("actual", F.lit(0)).alias("actual"),
        forecast.alias("forecast"),
    )


def _seasonal_index(history: DataFrame) -> Column:
    """Return the seasonal index of ``week``: its usual ratio to the centered 52-week average."""
    week = F.col("week")
    half_year = WEEKS_PER_YEAR // 2
    seasonal_week = F.pmod(week, F.lit(WEEKS_PER_YEAR))
    # Unpartitioned windows are safe here because there is only one row per week.
    week_window = Window.orderBy("week")
    rolling_year_total = F.sum("actual").over(
        week_window.rangeBetween(-half_year, half_year - 1)
    )
    weekly_totals = (
        history.groupBy(week)
        .agg(F.sum("actual").alias("actual"))
        .withColumns(
            {
                "usual": rolling_year_total / WEEKS_PER_YEAR,
                "first": F.min(week).over(week_window),
            }
        )
        .filter(week.between(F.col("first") + half_year, -half_year))
    )
    index = (F.sum("actual") + PRIOR_APPLICATIONS) / (
        F.sum("usual") + PRIOR_APPLICATIONS
    )
    index_by_week = dict(
        weekly_totals.groupBy(seasonal_week).agg(index).take(WEEKS_PER_YEAR)
    )
    return F.lit(
        [index_by_week.get(week_number, 1.0) for week_number in range(WEEKS_PER_YEAR)]
    )[seasonal_week]
