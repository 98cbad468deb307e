"""Consistency audits within and across tables."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import MONEY_SCALE, to_money_units
from studyloom.functions.predicates import has_text
from studyloom.operators.profiling import count_check_failures
from studyloom.operators.projection import union_all
from studyloom.operators.skew import find_keys_to_salt, salted_lookup_join
from studyloom.operators.statistics import value_counts
from studyloom.plans.applications import (
    APPLICATION_COLUMNS,
    rename_opportunity_key,
    join_applicants,
    drop_missing_learners,
    drop_imputed_dates,
)

# Allowed difference between cost_per_result * results and amount_spent, as a fraction of spend.
COST_TOLERANCE = Decimal("0.01")


def repeated_applications(applications: DataFrame) -> DataFrame:
    """Find learners with multiple applications to the same opportunity.

    ``distinct_rows`` is 1 for redelivered exact duplicates and greater for real re-applications.
    """
    with_keys = drop_missing_learners(applications).filter(
        has_text(F.col("learner_id"))
    )
    row_counts = rename_opportunity_key(value_counts(with_keys, APPLICATION_COLUMNS))
    pair_stats = row_counts.groupBy("enrollment_id", "opportunity_id").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("assigned_cohort").alias("cohorts"),
        F.min("apply_date").alias("first_apply_date"),
        F.max("apply_date").alias("last_apply_date"),
    )
    return pair_stats.filter(F.col("row_count") > 1)


def date_consistency_audit(
    accounts: DataFrame, applications: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """For each check, count the cleaned rows that have both dates and those out of order."""
    created_at = F.col("user_create_date")
    applied_at = F.col("apply_date").cast("timestamp_ntz")
    joined = join_applicants(
        drop_imputed_dates(applications), accounts, "user_id", "left"
    )
    end_dates = cohorts.select(
        F.col("cohort_code").alias("assigned_cohort"), "end_date"
    )
    hot_keys = find_keys_to_salt(applications, F.col("assigned_cohort"), end_dates)
    joined = salted_lookup_join(
        joined, end_dates, "assigned_cohort", ["apply_date"], "left", hot_keys
    )
    account_checks = {
        "modified_before_created": F.col("user_last_modified_date") < created_at,
        "born_after_signup": F.col("birthdate") > F.to_date(created_at),
    }
    application_checks = {
        "applied_before_signup": applied_at < created_at,
        "applied_after_end": applied_at > F.col("end_date"),
    }
    return union_all(
        [
            count_check_failures(accounts, account_checks),
            count_check_failures(
                cohorts, {"ends_before_start": F.col("end_date") < F.col("start_date")}
            ),
            count_check_failures(joined, application_checks),
        ]
    )


def campaign_metric_audit(raw_campaigns: DataFrame) -> DataFrame:
    """Count raw report rows with inconsistent metrics per ad account."""
    spend = F.col("amount_spent")
    results = F.col("results")
    views = F.col("landing_page_views")
    clicks = F.col("outbound_clicks")
    difference = F.abs(
        to_money_units(F.col("cost_per_result")) * results - to_money_units(spend)
    )
    # The difference is an integer number of money units, so it is safe to floor the tolerance.
    tolerance = F.floor(
        F.abs(spend) * F.lit(Decimal(int(COST_TOLERANCE.scaleb(MONEY_SCALE))))
    )
    return raw_campaigns.groupBy("ad_account_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(views > clicks).alias("views_over_clicks"),
        F.count_if(spend < 0).alias("negative_spend"),
        F.count_if((spend > 0) & (results == 0)).alias("spend_without_results"),
        F.count_if(difference > tolerance).alias("cost_mismatches"),
    )
