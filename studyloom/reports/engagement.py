"""Learner lifecycle reports: advertising, sign-up, first application and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.functions.dates import (
    MICROS_PER_SECOND,
    epoch_micros,
    to_month_index,
    truncate_to_month,
    from_month_index,
    week_start,
)
from studyloom.operators.filters import keep_not_null
from studyloom.operators.joins import with_total_count
from studyloom.operators.ordering import global_row_number
from studyloom.operators.projection import union_all
from studyloom.operators.statistics import lower_median, sum_or_zero
from studyloom.plans.applications import (
    APPLICATION_COLUMNS,
    join_applicants,
    drop_missing_learners,
    drop_imputed_dates,
)
from studyloom.sources.scratch import materialize

FIRST_WEEK_SECONDS = 7 * 24 * 3600


def number_applications(applications: DataFrame) -> DataFrame:
    """Add consecutive, deterministic row numbers in time order, plus the total row count."""
    sort_cols = [
        "apply_date",
        "enrollment_id",
        "learner_id",
        "assigned_cohort",
        "status",
    ]
    return with_total_count(
        global_row_number(applications.select(*APPLICATION_COLUMNS), sort_cols)
    )


def signup_conversion(
    accounts: DataFrame, profiles: DataFrame, applications: DataFrame
) -> DataFrame:
    """Count accounts, profiles and applicants per sign-up month, with the median time to apply.

    Time to apply runs from account creation to the first application at or after that time.
    """
    signups = keep_not_null(accounts, "user_create_date").select(
        "user_id",
        truncate_to_month("user_create_date").alias("signup_month"),
        epoch_micros("user_create_date").alias("created"),
    )
    wait_micros = epoch_micros("apply_date") - F.col("created")
    wait_times = (
        join_applicants(drop_imputed_dates(applications), signups, "user_id")
        .filter(wait_micros >= 0)
        .groupBy(F.col("enrollment_id").alias("user_id"))
        .agg(
            F.floor(F.min(wait_micros).cast("decimal(18,0)") / MICROS_PER_SECOND).alias(
                "wait"
            )
        )
    )
    profile_flags = profiles.select(
        F.col("learner_id").alias("user_id"), F.lit(True).alias("profiled")
    )
    outcomes = materialize(
        signups.join(profile_flags, "user_id", "left")
        .join(wait_times, "user_id", "left")
        .select("signup_month", "profiled", F.col("wait").cast("bigint"))
    )
    monthly_counts = outcomes.groupBy("signup_month").agg(
        F.count("*").alias("accounts"),
        F.count("profiled").alias("with_profile"),
        F.count("wait").alias("applied"),
        F.count_if(F.col("wait") < FIRST_WEEK_SECONDS).alias("applied_in_7_days"),
    )
    medians = lower_median(outcomes, "wait", by=["signup_month"])
    medians = medians.withColumnRenamed("wait", "median_wait_seconds")
    return monthly_counts.join(medians, "signup_month", "left")


def learner_retention(applications: DataFrame) -> DataFrame:
    """Compute the share of learners who apply in each later month, by first application month.

    In both windows, each partition has at most one row per month.
    """
    df = drop_missing_learners(drop_imputed_dates(applications))
    active = df.select(
        "enrollment_id", to_month_index("apply_date").alias("month")
    ).distinct()
    active = active.withColumn(
        "first", F.min("month").over(Window.partitionBy("enrollment_id"))
    )
    retained_counts = active.groupBy(
        from_month_index(F.col("first")).alias("first_month"),
        (F.col("month") - F.col("first")).alias("months_later"),
    ).agg(F.count("*").alias("learners"))
    initial_count = F.max("learners").over(Window.partitionBy("first_month"))
    return retained_counts.withColumn(
        "retention", safe_divide("learners", initial_count)
    )


def campaign_timing(
    campaigns: DataFrame,
    accounts: DataFrame,
    applications: DataFrame,
    cohorts: DataFrame,
) -> DataFrame:
    """Aggregate ad spend, sign-ups, applications and cohort starts by week to compare timing."""

    def select_with_week(df: DataFrame, time_col: str, *metrics) -> DataFrame:
        return keep_not_null(df, time_col).select(
            week_start(time_col).alias("week_start"), *metrics
        )

    events = union_all(
        [
            select_with_week(
                campaigns, "reporting_starts", "amount_spent", "outbound_clicks"
            ),
            select_with_week(accounts, "user_create_date", F.lit(1).alias("signups")),
            select_with_week(
                drop_imputed_dates(applications),
                "apply_date",
                F.lit(1).alias("applications"),
            ),
            select_with_week(cohorts, "start_date", F.lit(1).alias("cohort_starts")),
        ]
    )
    totals = (
        sum_or_zero(metric).alias(metric)
        for metric in events.drop("week_start").columns
    )
    weekly_totals = events.groupBy("week_start").agg(*totals)
    return weekly_totals.withColumn(
        "spend_per_signup", safe_divide("amount_spent", "signups")
    )
