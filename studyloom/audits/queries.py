"""Data-quality audit queries over a source directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from studyloom.audits import consistency, links
from studyloom.jobs.campaigns import audit_stages
from studyloom.operators import profiling
from studyloom.operators.keys import duplicate_groups
from studyloom.operators.projection import union_all, union_labelled
from studyloom.plans.campaign_rules import CAMPAIGNS
from studyloom.plans.learner_rules import STAGING_RULES
from studyloom.plans.source import Source
from studyloom.session import run_in_parallel
from studyloom.sources.tables import read_input

RAW_RULES = {
    **{f"raw_{name}": rules for name, rules in STAGING_RULES.items()},
    "raw_campaigns": CAMPAIGNS,
}

MODE_IMPUTED_COLUMNS = {
    "raw_accounts": ("gender", "city", "zip", "state"),
    "raw_profiles": ("degree", "institution", "major"),
    "raw_applications": ("assigned_cohort", "status"),
    "raw_opportunities": ("opportunity_name", "category"),
    "raw_campaigns": ("campaign_name",),
}
PARSED_COLUMNS = {
    "raw_accounts": ("user_create_date", "user_last_modified_date", "birthdate", "zip"),
    "raw_applications": ("apply_date", "status"),
    "raw_cohorts": ("start_date", "end_date", "size"),
}
FREE_TEXT_COLUMNS = {
    "raw_accounts": ("gender", "city", "state"),
    "raw_profiles": ("degree", "institution", "major", "country"),
}


def missing_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count null, blank, literal NULL and populated values in every raw column."""
    profiles = {
        table: profiling.missing_value_profile(read_input(spark, source, table))
        for table in RAW_RULES
    }
    return union_labelled(profiles, "table_name")


def value_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """List the top ten values of each mode-imputed column to show how dominant the mode is."""
    top_values = {
        table: profiling.value_frequencies(
            read_input(spark, source, table), columns, count=10
        )
        for table, columns in MODE_IMPUTED_COLUMNS.items()
    }
    return union_labelled(top_values, "table_name")


def value_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Profile value patterns in parsed columns to detect new formats before they are rejected."""
    patterns = {
        table: profiling.value_shapes(read_input(spark, source, table), columns)
        for table, columns in PARSED_COLUMNS.items()
    }
    return union_labelled(patterns, "table_name")


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find free-text values that differ only in case or padding, which can distort the mode."""
    return union_all(
        profiling.spelling_variants(read_input(spark, source, table), columns)
        for table, columns in FREE_TEXT_COLUMNS.items()
    )


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find null and duplicate keys that violate the primary keys of the staging tables."""
    violations = {
        table: profiling.key_violations(read_input(spark, source, table), rules)
        for table, rules in RAW_RULES.items()
        if rules.key
    }
    return union_labelled(violations, "table_name")


def conversion_failures(spark: SparkSession, source: str) -> DataFrame:
    """List raw values that fail type conversion or are too long, with their row counts."""
    failures = {
        table: profiling.conversion_failures(read_input(spark, source, table), rules)
        for table, rules in RAW_RULES.items()
        if any(rule.can_reject for rule in rules.columns)
    }
    return union_labelled(failures, "table_name")


def imputation_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much mode imputation inflates the most common value of each learner column."""
    tasks = [
        partial(
            profiling.mode_fill_impact,
            read_input(spark, source, table),
            RAW_RULES[table],
        )
        for table in ("raw_accounts", "raw_profiles", "raw_applications")
    ]
    return union_all(run_in_parallel(spark, tasks))


def campaign_duplicate_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate raw report rows with their counts."""
    return duplicate_groups(read_input(spark, source, "raw_campaigns"))


def audit_cleaning(spark: SparkSession, source: str) -> DataFrame:
    """Count report rows, nulls and duplicates before and after cleaning, without writing."""
    tables = Source(spark, source)
    return audit_stages(
        {"raw": tables.raw("raw_campaigns"), "cleaned": tables.campaigns()}
    )


def campaign_metric_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count report rows with inconsistent metrics per ad account."""
    return consistency.campaign_metric_audit(read_input(spark, source, "raw_campaigns"))


def repeated_applications(spark: SparkSession, source: str) -> DataFrame:
    """Find learners with multiple applications to the same opportunity."""
    return consistency.repeated_applications(Source(spark, source).applications())


def date_consistency_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count cleaned rows with inconsistent dates for each check."""
    tables = Source(spark, source)
    applications = tables.applications(fill=["assigned_cohort"])
    return consistency.date_consistency_audit(
        tables.accounts(), applications, tables.cohorts()
    )


def join_loss_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count applications by matched dimensions to explain rows missing from the master table."""
    return links.join_loss_audit(Source(spark, source).learner_tables(fill=[]))


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys with no match in the referenced table."""
    return links.orphan_keys(Source(spark, source).learner_tables(fill=[]))
