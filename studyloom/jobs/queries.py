"""Run each batch job from a source folder into a scratch warehouse and return its result."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.jobs import (
    campaigns,
    catalog_names,
    dashboard,
    exports,
    refresh,
    staging,
    updates,
)
from studyloom.plans.applications import APPLICATION_COLUMNS
from studyloom.plans.learner_rules import STAGING_RULES
from studyloom.sources.schemas import RAW_CAMPAIGNS
from studyloom.sources.scratch import scratch_folder
from studyloom.sources.tables import read_input


def clean_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return typed, keyed staged accounts with missing values imputed by mode or median."""
    return _load_staged_table(spark, source, "accounts")


def clean_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return staged profiles keyed by learner, with no invalid majors and nulls imputed by mode."""
    return _load_staged_table(spark, source, "profiles")


def clean_applications(spark: SparkSession, source: str) -> DataFrame:
    """Return typed staged applications with missing cohorts, timestamps and statuses imputed."""
    return _load_staged_table(spark, source, "applications").select(
        *APPLICATION_COLUMNS
    )


def clean_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return staged cohorts keyed by code, with epoch milliseconds converted to timestamps."""
    return _load_staged_table(spark, source, "cohorts")


def clean_opportunities(spark: SparkSession, source: str) -> DataFrame:
    """Return staged opportunities keyed by id, excluding incomplete records."""
    return _load_staged_table(spark, source, "opportunities")


def quarantine_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Stage the five learner tables and count their quarantined rows by reason."""
    tables = list(STAGING_RULES)
    version = staging.load_staging(spark, source, scratch_folder(spark), tables)
    return staging.quarantine_reasons(version, tables)


def build_master(spark: SparkSession, source: str) -> DataFrame:
    """Build the master table: one numbered row per application that matches all four dimensions."""
    return refresh.refresh_learners(spark, source, scratch_folder(spark)).read(
        refresh.MASTER
    )


def refresh_learner_tables(spark: SparkSession, source: str) -> DataFrame:
    """Refresh all six learner tables and reconcile their row counts against the input."""
    version = refresh.refresh_learners(spark, source, scratch_folder(spark))
    return refresh.reconcile_row_counts(version, source)


def strict_refresh_rollback(spark: SparkSession, source: str) -> DataFrame:
    """Run a non-strict refresh, then a strict one, and report the version visible to readers."""
    target = scratch_folder(spark)
    refresh.refresh_learners(spark, source, target)
    return refresh.try_strict_refresh(spark, source, target)


def clean_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Return the imputed, title-cased and deduplicated campaign table after one load."""
    version = campaigns.load_campaigns(spark, source, scratch_folder(spark))
    return version.read(campaigns.CAMPAIGN_TABLE)


def audit_campaign_load(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, nulls and duplicates in the raw reports and after each of two campaign loads."""
    target = scratch_folder(spark)
    stages = {"raw": read_input(spark, source, "raw_campaigns")}
    for stage in ("first_load", "second_load"):
        version = campaigns.load_campaigns(spark, source, target)
        stages[stage] = version.read(campaigns.CAMPAIGN_TABLE)
    campaigns.publish_duplicates(spark, target)
    return campaigns.audit_stages(stages)


def ingest_campaign_exports(spark: SparkSession, source: str) -> DataFrame:
    """Ingest report exports and return the valid records with their export id and line number."""
    version = exports.ingest_exports(spark, source, scratch_folder(spark))
    return version.read(exports.EXPORT_RECORDS).drop("exported_at")


def upsert_campaign_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw report rows with restatements upserted and tagged with their ``export_id``."""
    version = exports.merge_restatements(spark, source, scratch_folder(spark))
    return version.read(exports.RESTATED_CAMPAIGNS).select(
        *RAW_CAMPAIGNS.names, "export_id"
    )


def publish_dashboard_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Run the full dashboard pipeline and return control totals for its four extracts."""
    version = dashboard.publish_dashboard(spark, source, scratch_folder(spark))
    return dashboard.extract_totals(version)


def publish_catalog_tables(spark: SparkSession, source: str) -> DataFrame:
    """Publish catalog views before and after restatements; return the totals a new session sees."""
    target = scratch_folder(spark)
    namespace = f"studyloom_{uuid.uuid4().hex}"

    def publish_and_collect_totals(run_no: int, restated: bool) -> DataFrame:
        catalog_names.publish_to_catalog(
            spark, source, target, namespace, restated=restated
        )
        totals_df = catalog_names.catalog_totals(spark.newSession(), namespace)
        return spark.createDataFrame(
            totals_df.select(F.lit(run_no).alias("run_no"), "*").toArrow()
        )

    first_run_df = publish_and_collect_totals(1, restated=False)
    exports.merge_restatements(spark, source, target)
    return first_run_df.union(publish_and_collect_totals(2, restated=True))


def upsert_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return the staged accounts with updates upserted and tagged with their ``update_id``."""
    target = scratch_folder(spark)
    staging.load_staging(spark, source, target, ["accounts"])
    return updates.merge_account_updates(spark, source, target).read("accounts")


def update_master_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Merge account updates and return the learners whose master rows changed."""
    target = scratch_folder(spark)
    refresh.refresh_learners(spark, source, target)
    return updates.merge_account_updates(spark, source, target).read(
        updates.MASTER_CHANGES
    )


def account_location_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each learner's location history with validity intervals."""
    version = updates.publish_location_history(spark, source, scratch_folder(spark))
    return version.read(updates.LOCATION_HISTORY)


def _load_staged_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return staging.load_staging(spark, source, scratch_folder(spark), [table]).read(
        table
    )
