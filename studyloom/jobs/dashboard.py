"""End-to-end pipeline from raw tables to dashboard extracts, published as one version."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.jobs.campaigns import CAMPAIGN_TABLE, replace_campaigns
from studyloom.jobs.exports import RESTATED_CAMPAIGNS
from studyloom.jobs.refresh import MASTER, write_learner_tables
from studyloom.operators.projection import union_all
from studyloom.operators.statistics import sum_or_zero
from studyloom.reports.campaigns import campaign_cost_efficiency
from studyloom.reports.cohorts import cohort_trend
from studyloom.reports.learners import learner_kpis, learners_by_country
from studyloom.session import run_in_parallel
from studyloom.sources.schemas import RAW_CAMPAIGNS
from studyloom.sources.tables import read_input
from studyloom.sources.warehouse import Draft, Version, Warehouse


class DashboardPage(NamedTuple):
    """A dashboard page's extract name, report function, source table and control total column."""

    extract: str
    report: Callable[[DataFrame], DataFrame]
    table: str
    control_column: str


PAGES = (
    DashboardPage("learner_kpis", learner_kpis, MASTER, "applications"),
    DashboardPage("learners_by_country", learners_by_country, MASTER, "applications"),
    DashboardPage("cohort_trend", cohort_trend, MASTER, "applications"),
    DashboardPage(
        "campaign_cost_efficiency",
        campaign_cost_efficiency,
        CAMPAIGN_TABLE,
        "outbound_clicks",
    ),
)


def publish_dashboard(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    restated: bool = False,
) -> Version:
    """Run the learner and campaign loads, write one extract per page, and publish atomically.

    Every table is overwritten, so the result depends only on the input and not on earlier runs.
    With ``restated``, report rows are read from the ``merge_restatements`` output in ``target``.
    """
    with Warehouse(spark, target).publish() as draft:
        if restated:
            campaigns_df = draft.read(RESTATED_CAMPAIGNS).select(*RAW_CAMPAIGNS.names)
        else:
            campaigns_df = read_input(spark, source, "raw_campaigns")
        load_tasks = [
            lambda: write_learner_tables(draft, source, strict),
            lambda: replace_campaigns(draft, campaigns_df, strict),
        ]
        run_in_parallel(spark, load_tasks)
        run_in_parallel(spark, [partial(_write_extract, draft, page) for page in PAGES])
    return draft


def extract_totals(version: Version) -> DataFrame:
    """Return each published extract's row count and control total for dashboard reconciliation."""
    return union_all(
        version.read(page.extract).agg(
            F.lit(page_number).alias("page"),
            F.lit(page.extract).alias("extract_name"),
            F.count("*").alias("row_count"),
            sum_or_zero(page.control_column).alias("control_total"),
        )
        for page_number, page in enumerate(PAGES, start=1)
    )


def _write_extract(draft: Draft, page: DashboardPage) -> None:
    draft.replace(page.extract, page.report(draft.read(page.table)))
