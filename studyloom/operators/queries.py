"""Queries that apply each generic operator to the full table it processes during loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions.parsing import DAY_FIRST_DATE, parse_guarded_date
from studyloom.operators import (
    filters,
    joins,
    keys,
    ordering,
    profiling,
    projection,
    statistics,
)
from studyloom.operators.cleaning import TableRules, impute
from studyloom.plans.campaign_rules import CAMPAIGNS, MAX_LABEL_LENGTH
from studyloom.plans.learner_rules import (
    ACCOUNTS,
    APPLICATIONS,
    OPPORTUNITIES,
    PROFILES,
)
from studyloom.plans.source import Source
from studyloom.sources.schemas import RAW_CAMPAIGNS, TEXT
from studyloom.sources.tables import read_input


def project_columns(spark: SparkSession, source: str) -> DataFrame:
    """Select the key columns of the raw applications and give them descriptive names."""
    mapping = {
        "learner": "enrollment_id",
        "opportunity": "learner_id",
        "cohort": "assigned_cohort",
    }
    return projection.project_columns(
        read_input(spark, source, "raw_applications"), mapping
    )


def conform_schema(spark: SparkSession, source: str) -> DataFrame:
    """Enforce the campaign table's types and length limits on the cleaned campaign rows."""
    max_lengths = {
        field.name: MAX_LABEL_LENGTH
        for field in RAW_CAMPAIGNS
        if field.dataType == TEXT
    }
    return projection.conform_schema(
        Source(spark, source).campaigns(), RAW_CAMPAIGNS, max_lengths
    )


def keep_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return campaign rows with non-null outbound clicks."""
    return filters.keep_not_null(
        read_input(spark, source, "raw_campaigns"), "outbound_clicks"
    )


def keep_not_null_text(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts whose gender is neither null nor the string ``NULL``."""
    return filters.keep_not_null_text(
        read_input(spark, source, "raw_accounts"), "gender"
    )


def keep_not_in(spark: SparkSession, source: str) -> DataFrame:
    """Return profiles whose degree is not null, blank or the uppercase string ``NULL``."""
    return filters.keep_not_in(
        read_input(spark, source, "raw_profiles"), "degree", ("", "NULL")
    )


def keep_not_blank(spark: SparkSession, source: str) -> DataFrame:
    """Return applications with a non-blank cohort."""
    return filters.keep_not_blank(
        read_input(spark, source, "raw_applications"), "assigned_cohort"
    )


def keep_matching(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts whose birthdate matches the ``dd-mm-yyyy`` format."""
    accounts = read_input(spark, source, "raw_accounts")
    return filters.keep_matching(accounts, "birthdate", DAY_FIRST_DATE)


def drop_all_placeholder(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts with at least one of gender, city, zip and state populated."""
    return ACCOUNTS.keep(read_input(spark, source, "raw_accounts"))


def drop_all_missing(spark: SparkSession, source: str) -> DataFrame:
    """Drop applications in which every column is missing, using per-column predicates."""
    return APPLICATIONS.keep(read_input(spark, source, "raw_applications"))


def require_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return opportunities that have an id, a name, a category and tracking questions."""
    return OPPORTUNITIES.keep(read_input(spark, source, "raw_opportunities"))


def row_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the campaign rows after cleaning."""
    return statistics.row_count(Source(spark, source).campaigns())


def value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the occurrences of each raw city value."""
    return statistics.value_counts(read_input(spark, source, "raw_accounts"), ["city"])


def top_by_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Return the five most frequent raw institution values."""
    return statistics.top_by_frequency(
        read_input(spark, source, "raw_profiles"), "institution", 5
    )


def mode_text(spark: SparkSession, source: str) -> DataFrame:
    """Compute the modes used to impute a profile's degree, institution and major."""
    profiles = read_input(spark, source, "raw_profiles")
    return PROFILES.fill_row(profiles, ["degree", "institution", "major"])


def mode_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Compute the application status fill value: the mode of the raw strings, as an integer."""
    return APPLICATIONS.fill_row(
        read_input(spark, source, "raw_applications"), ["status"]
    )


def latest_timestamp(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest application timestamp, parsing first as UTC offsets break string order."""
    return APPLICATIONS.fill_row(
        read_input(spark, source, "raw_applications"), ["apply_date"]
    )


def mean_integer(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean clicks and views per campaign row, rounded to integers."""
    campaigns = read_input(spark, source, "raw_campaigns")
    return CAMPAIGNS.fill_row(campaigns, ["outbound_clicks", "landing_page_views"])


def mean_decimal(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean cost per click, rounded to two decimal places."""
    return CAMPAIGNS.fill_row(read_input(spark, source, "raw_campaigns"), ["cpc"])


def lower_median(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact lower median of the valid birthdates."""
    accounts = read_input(spark, source, "raw_accounts")
    birthdates = accounts.select(
        parse_guarded_date(F.col("birthdate")).alias("birthdate")
    )
    return statistics.lower_median(birthdates, "birthdate")


def attach_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Return each campaign row's clicks with the global mean and maximum."""
    clicks = read_input(spark, source, "raw_campaigns").select(
        "campaign_name", "outbound_clicks"
    )
    global_stats = clicks.agg(
        F.avg("outbound_clicks").alias("mean_clicks"),
        F.max("outbound_clicks").alias("most_clicks"),
    )
    return joins.attach_statistics(clicks, global_stats)


def with_total_count(spark: SparkSession, source: str) -> DataFrame:
    """Add the total row count to every raw account row."""
    return joins.with_total_count(read_input(spark, source, "raw_accounts"))


def global_row_number(spark: SparkSession, source: str) -> DataFrame:
    """Number the non-null birthdates in the lexicographic order used by the default imputation."""
    accounts = filters.keep_not_null(
        read_input(spark, source, "raw_accounts"), "birthdate"
    )
    order_by = ["birthdate", "user_id"]
    return ordering.global_row_number(accounts.select(*order_by), order_by)


def add_surrogate_key(spark: SparkSession, source: str) -> DataFrame:
    """Add a 1-based surrogate key, in arbitrary order, to the raw applications, which have no key."""
    return ordering.add_surrogate_key(
        read_input(spark, source, "raw_applications"), "index_no"
    )


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Find null or duplicate primary keys in the raw accounts."""
    return keys.check_primary_key(
        read_input(spark, source, "raw_accounts"), ["user_id"]
    )


def distinct_rows(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the raw campaign rows."""
    return read_input(spark, source, "raw_campaigns").distinct()


def duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate raw applications with their counts."""
    return keys.duplicate_groups(read_input(spark, source, "raw_applications"))


def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in the four campaign columns that are imputed during cleaning."""
    campaigns = read_input(spark, source, "raw_campaigns")
    return profiling.null_counts(campaigns, list(CAMPAIGNS.statistics))


def impute_constant(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing profile countries with ``UNKNOWN``."""
    return _impute_columns(
        read_input(spark, source, "raw_profiles"), PROFILES, "learner_id", "country"
    )


def impute_mode(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing account gender, city and state values with each column's mode."""
    accounts = read_input(spark, source, "raw_accounts")
    return _impute_columns(accounts, ACCOUNTS, "user_id", "gender", "city", "state")


def impute_numeric_mode(spark: SparkSession, source: str) -> DataFrame:
    """Parse account zips, imputing non-numeric ones with the mode and rejecting overflows."""
    return _impute_columns(
        read_input(spark, source, "raw_accounts"), ACCOUNTS, "user_id", "zip"
    )


def impute_median(spark: SparkSession, source: str) -> DataFrame:
    """Impute malformed birthdates with the lexicographic median; reject invalid calendar dates."""
    return _impute_columns(
        read_input(spark, source, "raw_accounts"), ACCOUNTS, "user_id", "birthdate"
    )


def impute_latest(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing application timestamps with the latest one; reject malformed timestamps."""
    applications = read_input(spark, source, "raw_applications")
    return _impute_columns(applications, APPLICATIONS, "enrollment_id", "apply_date")


def impute_mean(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing campaign clicks, views and cost per click with rounded means."""
    metrics = ("outbound_clicks", "landing_page_views", "cpc")
    return _impute_columns(
        read_input(spark, source, "raw_campaigns"), CAMPAIGNS, "campaign_name", *metrics
    )


def _impute_columns(
    raw: DataFrame, rules: TableRules, id_col: str, *columns: str
) -> DataFrame:
    """Apply the rules for ``columns`` only, passing ``id_col`` through to identify the rows."""
    return impute(raw.select(id_col, *columns), *(rules[column] for column in columns))
