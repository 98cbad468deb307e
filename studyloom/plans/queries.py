"""Queries on a source folder: each master join, plus the standard and alternative imputations."""

from pyspark.sql import DataFrame, SparkSession

from studyloom.plans import better_fills, master
from studyloom.plans.applications import APPLICATION_COLUMNS
from studyloom.plans.learner_rules import ACCOUNTS
from studyloom.plans.source import Source
from studyloom.sources.tables import read_input


def join_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return the learners who have both a profile and an account."""
    tables = Source(spark, source)
    return master.join_accounts(tables.profiles(), tables.accounts())


def join_applications(spark: SparkSession, source: str) -> DataFrame:
    """Join applications to the location of each learner with both a profile and an account."""
    tables = Source(spark, source).learner_tables()
    learners = master.join_accounts(tables.profiles, tables.accounts)
    locations = learners.select("learner_id", "country", "state", "city")
    return master.join_applications(
        locations, tables.applications.select(*APPLICATION_COLUMNS)
    )


def join_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Inner-join applications to their original or imputed cohort, adding its dates and size."""
    tables = Source(spark, source)
    applications = master.rename_application_keys(
        tables.applications().select(*APPLICATION_COLUMNS)
    )
    return master.join_cohorts(applications, tables.cohorts())


def join_opportunities(spark: SparkSession, source: str) -> DataFrame:
    """Inner-join applications to their opportunity, adding its name and category."""
    tables = Source(spark, source)
    applications = master.rename_application_keys(
        tables.applications().select(*APPLICATION_COLUMNS)
    )
    catalogue = tables.opportunities().select(
        "opportunity_id", "opportunity_name", "category"
    )
    return master.join_opportunities(applications, catalogue)


def account_fill_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the four modes and the median used to impute missing account values."""
    columns = ["gender", "city", "zip", "state", "birthdate"]
    return ACCOUNTS.fill_row(read_input(spark, source, "raw_accounts"), columns)


def clean_by_rules(spark: SparkSession, source: str) -> DataFrame:
    """Clean profiles with stricter rules and count the missing values in each."""
    return better_fills.clean_profiles_strictly(
        read_input(spark, source, "raw_profiles")
    )


def impute_birthdate_by_date(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's birthdate, imputing missing values with the chronological median."""
    return better_fills.impute_birthdate_by_date(
        read_input(spark, source, "raw_accounts")
    )


def impute_state_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's state, imputing missing values with the mode for its city."""
    return better_fills.impute_state_by_city(read_input(spark, source, "raw_accounts"))


def impute_cohort_by_time(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing cohorts with the opportunity's current cohort as of the application date."""
    return better_fills.impute_cohort_by_time(Source(spark, source).applications())


def impute_means_by_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Return each report row's clicks, views and cost per click, imputed with campaign means."""
    return better_fills.impute_means_by_campaign(
        read_input(spark, source, "raw_campaigns")
    )
