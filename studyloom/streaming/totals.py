"""Running totals for the dashboard's live metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studyloom.functions.dates import truncate_to_month
from studyloom.jobs.campaigns import CAMPAIGN_TABLE
from studyloom.jobs.staging import load_fill_values
from studyloom.operators.cleaning import TableCleaner
from studyloom.operators.keys import row_hash
from studyloom.plans.applications import rename_opportunity_key
from studyloom.plans.campaign_rules import CAMPAIGNS
from studyloom.plans.learner_rules import APPLICATIONS
from studyloom.reports.campaigns import headline_totals
from studyloom.sources.warehouse import Warehouse
from studyloom.streaming.copies import deduplicate_locally
from studyloom.streaming.sinks import upsert_stream

CAMPAIGN_TOTALS = "campaign_totals"
APPLICATION_COUNTS = "application_counts"


def maintain_running_totals(
    stream: DataFrame,
    target: str,
    table: str,
    group_columns: Sequence[str],
    measures: Sequence[Column],
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate ``measures`` per group and upsert them into a table; null keys form their own group."""
    return upsert_stream(
        stream.groupBy(*group_columns).agg(*measures),
        target,
        table,
        group_columns,
        every,
    )


def maintain_campaign_totals(
    raw_campaigns: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals of spend, clicks, views and results per ad account and result type.

    Missing values are imputed with the campaign fill values stored in the warehouse. Cleaned rows
    are deduplicated across all micro-batches; the state stores a hash instead of the full row.
    """
    fill_values = load_fill_values(
        Warehouse(raw_campaigns.sparkSession, target).current(), CAMPAIGN_TABLE
    )
    campaigns = deduplicate_locally(
        TableCleaner(raw_campaigns, CAMPAIGNS, fill_values).convertible()
    )
    campaigns = campaigns.withColumn(
        "digest", row_hash(campaigns.columns)
    ).dropDuplicates(["digest"])
    group_columns = ["ad_account_name", "result_type"]
    return maintain_running_totals(
        campaigns, target, CAMPAIGN_TOTALS, group_columns, headline_totals(), every
    )


def maintain_application_counts(
    raw_applications: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain application counts per opportunity and month, without imputing missing values."""
    applications = rename_opportunity_key(
        TableCleaner(raw_applications, APPLICATIONS, fills={}).loaded()
    )
    with_month_df = applications.withColumn(
        "apply_month", truncate_to_month("apply_date")
    )
    measures = [
        F.count("*").alias("applications"),
        F.count_if("cohort_filled").alias("missing_cohort"),
        F.count_if("status_filled").alias("missing_status"),
    ]
    group_columns = ["opportunity_id", "apply_month"]
    return maintain_running_totals(
        with_month_df, target, APPLICATION_COUNTS, group_columns, measures, every
    )
