"""Run each streaming job over a full source folder into a scratch warehouse and return its table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studyloom.functions.dates import truncate_to_month
from studyloom.jobs.campaigns import CAMPAIGN_TABLE
from studyloom.jobs.refresh import MASTER
from studyloom.jobs.staging import stage_tables, save_fill_values
from studyloom.operators.statistics import sums
from studyloom.plans.campaign_rules import CAMPAIGNS
from studyloom.plans.learner_rules import APPLICATIONS
from studyloom.plans.master import MASTER_KEY
from studyloom.session import run_in_parallel
from studyloom.sources.scratch import scratch_folder
from studyloom.sources.tables import read_input, stream_input
from studyloom.sources.warehouse import Warehouse
from studyloom.streaming import applications, exports, totals


def stream_campaign_load(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned rows of all delivered report files, loading each file once."""
    export_stream = stream_input(spark, source, "campaign_exports")
    return _run_stream_to_completion(
        exports.load_arriving_exports, [export_stream], exports.EXPORTED_CAMPAIGNS
    )


def stream_export_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return counts of deliveries, files, records, rejected lines and nulls per export month."""
    export_stream = stream_input(spark, source, "campaign_exports")
    return _run_stream_to_completion(
        exports.maintain_export_quality, [export_stream], exports.EXPORT_QUALITY
    )


def stream_campaign_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return totals of the cleaned report rows per ad account and result type."""
    target = scratch_folder(spark)
    with Warehouse(spark, target).publish() as draft:
        fill_values = CAMPAIGNS.fill_values(read_input(spark, source, "raw_campaigns"))
        save_fill_values(draft, CAMPAIGN_TABLE, fill_values)
    stream = stream_input(spark, source, "raw_campaigns")
    return _run_stream_to_completion(
        totals.maintain_campaign_totals, [stream], totals.CAMPAIGN_TOTALS, target
    )


def stream_running_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count and spend per month of the raw, uncleaned reports."""

    def maintain_monthly_spend(stream: DataFrame, target: str) -> StreamingQuery:
        with_month_df = stream.withColumn(
            "report_month", truncate_to_month("reporting_starts")
        )
        measures = [F.count("*").alias("report_rows"), *sums("amount_spent")]
        return totals.maintain_running_totals(
            with_month_df, target, "spend", ["report_month"], measures
        )

    return _run_stream_to_completion(
        maintain_monthly_spend, [stream_input(spark, source, "raw_campaigns")], "spend"
    )


def stream_application_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return application counts and missing-value counts per opportunity and month."""
    stream = stream_input(spark, source, "raw_applications")
    return _run_stream_to_completion(
        totals.maintain_application_counts, [stream], totals.APPLICATION_COUNTS
    )


def stream_current_applications(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest application per learner and opportunity."""
    stream = stream_input(spark, source, "raw_applications")
    table = applications.CURRENT_APPLICATIONS
    return _run_stream_to_completion(
        applications.maintain_current_applications, [stream], table
    )


def stream_signup_applications(spark: SparkSession, source: str) -> DataFrame:
    """Return the applications made within a week of the learner's sign-up."""
    streams = [
        stream_input(spark, source, name)
        for name in ("raw_accounts", "raw_applications")
    ]
    return _run_stream_to_completion(
        applications.match_early_applications, streams, applications.EARLY_APPLICATIONS
    )


def stream_master_rows(spark: SparkSession, source: str) -> DataFrame:
    """Stream all applications into an empty master table and return its rows."""
    target = scratch_folder(spark)
    dimension_tables = ["accounts", "profiles", "cohorts", "opportunities"]
    raw_applications = read_input(spark, source, "raw_applications")
    with Warehouse(spark, target).publish() as draft:
        setup_tasks = [
            lambda: stage_tables(draft, source, dimension_tables),
            lambda: save_fill_values(
                draft, "applications", APPLICATIONS.fill_values(raw_applications)
            ),
        ]
        run_in_parallel(spark, setup_tasks)
    stream = stream_input(spark, source, "raw_applications")
    return _run_stream_to_completion(
        applications.append_master_rows, [stream], MASTER, target
    ).drop(MASTER_KEY)


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery],
    streams: list[DataFrame],
    table: str,
    target: str | None = None,
) -> DataFrame:
    """Run a streaming job until all available input is processed, then read its output table."""
    spark = streams[0].sparkSession
    target = target or scratch_folder(spark)
    start_query(*streams, target).awaitTermination()
    return Warehouse(spark, target).current().read(table)
