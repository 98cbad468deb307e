"""Alternatives to the default imputation, which uses a single fill value for an entire column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.parsing import parse_guarded_date
from studyloom.functions.predicates import count_true, is_null_text
from studyloom.functions.text import UNKNOWN, normalize_case, null_if_token, trim_text
from studyloom.operators.answers import clean_answers
from studyloom.operators.cleaning import ColumnRule, impute
from studyloom.operators.imputation import (
    Constant,
    Median,
    Mode,
    compute_fill_values,
    with_group_fill_values,
)
from studyloom.operators.ordering import with_previous_value
from studyloom.plans.applications import APPLICATION_COLUMNS
from studyloom.plans.campaign_rules import CAMPAIGNS
from studyloom.plans.learner_rules import JUNK_MAJORS

ANSWER_PLACEHOLDERS = ("", "N/A", *JUNK_MAJORS)


def clean_profiles_strictly(raw_profiles: DataFrame) -> DataFrame:
    """Clean profiles using one missing-value definition for all answers and case-insensitive modes."""
    return clean_answers(
        raw_profiles,
        fills={
            "degree": Mode(),
            "institution": Constant(UNKNOWN),
            "major": Mode(),
            "country": Constant(UNKNOWN),
        },
        placeholders=ANSWER_PLACEHOLDERS,
        drop_without=("degree", "institution", "major"),
    )


def impute_birthdate_by_date(raw_accounts: DataFrame) -> DataFrame:
    """Impute missing or invalid birthdates with the chronological, not lexicographic, median."""
    birthdates = raw_accounts.select(
        trim_text(F.col("user_id")).alias("user_id"),
        parse_guarded_date(F.col("birthdate")).alias("birthdate"),
    )
    return impute(birthdates, ColumnRule("birthdate", fill=Median(), flag="was_filled"))


def impute_state_by_city(raw_accounts: DataFrame) -> DataFrame:
    """Impute missing states with the per-city mode, falling back to the global mode."""
    locations = raw_accounts.select(
        trim_text(F.col("user_id")).alias("user_id"),
        null_if_token(normalize_case(F.col("city")), ("", "NULL")).alias("city"),
        null_if_token(normalize_case(F.col("state")), ("", "NULL")).alias("state"),
    )
    statistics = {"state": Mode()}
    locations_with_fills, city_fills = with_group_fill_values(
        locations, statistics, by="city"
    )
    global_fills = compute_fill_values(locations, statistics)
    state_source = F.when(F.isnotnull("state"), "stated").when(
        city_fills["state"].isNotNull(), "city"
    )
    return locations_with_fills.select(
        "user_id",
        "city",
        F.coalesce("state", city_fills["state"], global_fills["state"]).alias("state"),
        state_source.otherwise("table").alias("state_source"),
    )


def impute_cohort_by_time(applications: DataFrame) -> DataFrame:
    """Re-impute missing cohorts in cleaned applications by forward-filling within each opportunity.

    Rows without an observed timestamp or an earlier observed cohort keep the global fill value.
    """
    is_imputed = F.col("cohort_filled")
    cohort = F.col("assigned_cohort")
    is_eligible = ~F.col("date_filled") & F.isnotnull("learner_id")
    observed_cohort = F.when(is_eligible & ~is_imputed & ~is_null_text(cohort), cohort)
    # On timestamp ties, observed cohorts sort before imputed ones, and the smallest cohort sorts last.
    order_by = ["apply_date", "cohort_filled", F.desc("assigned_cohort")]
    lagged = with_previous_value(
        applications, observed_cohort, "donated", order_by, by=["learner_id"]
    )
    fill_value = F.when(is_imputed & is_eligible, F.col("donated"))
    cohort_source = (
        F.when(~is_imputed, "stated")
        .when(fill_value.isNotNull(), "earlier")
        .otherwise("table")
    )
    cohort_columns = {
        "assigned_cohort": F.coalesce(fill_value, cohort),
        "cohort_source": cohort_source,
    }
    return lagged.withColumns(cohort_columns).select(
        *APPLICATION_COLUMNS, "cohort_source"
    )


def impute_means_by_campaign(raw_campaigns: DataFrame) -> DataFrame:
    """Impute clicks, views and cost per click with per-campaign means, falling back to global means."""
    metrics = ("outbound_clicks", "landing_page_views", "cpc")
    statistics = {name: CAMPAIGNS[name].fill for name in metrics}
    campaigns = raw_campaigns.withColumn("campaign", F.upper("campaign_name"))
    campaigns, campaign_means = with_group_fill_values(
        campaigns, statistics, by="campaign"
    )
    global_means = compute_fill_values(raw_campaigns, statistics)
    return campaigns.select(
        "ad_account_name",
        "campaign_name",
        "reporting_starts",
        *(
            F.coalesce(name, campaign_means[name], global_means[name]).alias(name)
            for name in metrics
        ),
        count_true(F.isnull(name) for name in metrics).alias("missing_values"),
    )
