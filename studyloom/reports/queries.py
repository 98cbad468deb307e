"""Reports computed directly from a source directory, using the default dashboard settings."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.jobs.sketches import LEARNER_SKETCHES, publish_learner_sketches
from studyloom.operators.filters import apply_dashboard_filters
from studyloom.plans.source import Source
from studyloom.reports import campaigns, cohorts, engagement, learners, opportunities
from studyloom.sources.scratch import scratch_folder

REPORTING_DAY = datetime.date(2025, 12, 31)
REPORTING_PERIOD = (datetime.date(2024, 1, 1), datetime.date(2025, 1, 1))


def learner_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Count applications, learners, countries, opportunities, institutions and cohorts."""
    return learners.learner_kpis(Source(spark, source).master(fill=[]))


def filtered_learner_kpis(
    spark: SparkSession,
    source: str,
    categories: Sequence[str] = ("COURSE", "INTERNSHIP"),
    genders: Sequence[str] = ("FEMALE",),
    period: tuple[datetime.date, datetime.date] = REPORTING_PERIOD,
) -> DataFrame:
    """Return learner KPIs filtered by category, gender and application period (end exclusive)."""
    value_filters = {"category": categories, "gender": genders}
    filtered_df = apply_dashboard_filters(
        Source(spark, source).master(), value_filters, {"apply_date": period}
    )
    return learners.learner_kpis(filtered_df)


def learners_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return the learner count, application count and learner share per country."""
    return learners.learners_by_country(Source(spark, source).master(fill=[]))


def underserved_regions(spark: SparkSession, source: str) -> DataFrame:
    """Return the three regions with the fewest learners."""
    tables = Source(spark, source)
    return learners.underserved_regions(
        tables.master(fill=[]), tables.raw("country_regions")
    )


def geography_drill_down(spark: SparkSession, source: str) -> DataFrame:
    """Roll up learner and application counts by country, state and city."""
    return learners.geography_drill_down(Source(spark, source).master(fill=[]))


def learner_filter_cube(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact metrics for every combination of country, gender, category and year."""
    return learners.learner_filter_cube(Source(spark, source).master())


def learner_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Count learners by gender, degree and age band as of the reporting day."""
    return learners.learner_demographics(
        Source(spark, source).master(fill=[]), REPORTING_DAY
    )


def top_institutions_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five institutions by learner count in each country."""
    return learners.top_institutions_by_country(Source(spark, source).master(fill=[]))


def learner_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return one engagement record per learner."""
    return learners.learner_summary(Source(spark, source).master())


def average_cohort_size(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean cohort size, both weighted by application count and unweighted."""
    return cohorts.average_cohort_size(Source(spark, source).master(fill=[]))


def cohort_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return cohort count and size per start year, with the year-over-year change."""
    return cohorts.cohort_trend(Source(spark, source).master(fill=[]))


def peak_year_decline(spark: SparkSession, source: str) -> DataFrame:
    """Return the year of peak cohort size and the decline since then."""
    return cohorts.peak_year_decline(Source(spark, source).master(fill=[]))


def cohort_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Compare each cohort's applicant count with its size."""
    tables = Source(spark, source)
    applications = tables.applications(fill=["assigned_cohort"])
    return cohorts.cohort_utilization(applications, tables.cohorts())


def active_learners_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count active learners and cohorts per category and month."""
    return cohorts.active_learners_by_month(Source(spark, source).master(fill=[]))


def opportunity_status_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the application status distribution for each opportunity and its category."""
    return opportunities.opportunity_status_mix(Source(spark, source).master())


def monthly_application_trend(spark: SparkSession, source: str) -> DataFrame:
    """Count applications per category and month, with a running total and year-over-year growth."""
    tables = Source(spark, source)
    applications = tables.applications(fill=[])
    return opportunities.monthly_application_trend(applications, tables.opportunities())


def median_apply_date_by_opportunity(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact quartiles of application timestamps, per opportunity and overall."""
    applications = Source(spark, source).applications(fill=[])
    return opportunities.median_apply_date_by_opportunity(applications)


def opportunity_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return the shared learner count and lift for each pair of opportunities."""
    tables = Source(spark, source)
    return opportunities.opportunity_pairs(
        tables.applications(fill=[]), tables.opportunities()
    )


def opportunity_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return learner transitions between opportunities and the time between applications."""
    tables = Source(spark, source)
    applications = tables.applications(fill=[])
    return opportunities.opportunity_transitions(applications, tables.opportunities())


def number_applications(spark: SparkSession, source: str) -> DataFrame:
    """Assign row numbers to all applications in chronological order."""
    return engagement.number_applications(Source(spark, source).applications())


def signup_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Return account conversion to profiles and applications per sign-up month."""
    tables = Source(spark, source)
    applications = tables.applications(fill=[])
    return engagement.signup_conversion(
        tables.accounts(), tables.profiles(), applications
    )


def learner_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of each month's new applicants who apply again in each later month."""
    return engagement.learner_retention(Source(spark, source).applications(fill=[]))


def campaign_timing(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly ad spend, sign-ups, applications and cohort starts."""
    tables = Source(spark, source)
    return engagement.campaign_timing(
        tables.campaigns(),
        tables.accounts(),
        tables.applications(fill=[]),
        tables.cohorts(),
    )


def campaign_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return total spend, clicks, landing page views and results."""
    return campaigns.campaign_kpis(Source(spark, source).campaigns())


def filtered_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return KPIs for active or completed campaigns in the reporting period."""
    filtered_df = apply_dashboard_filters(
        Source(spark, source).campaigns(),
        values={"delivery_status": ["Active", "Completed"]},
        ranges={"reporting_starts": REPORTING_PERIOD},
    )
    return campaigns.campaign_kpis(filtered_df)


def top_campaigns(
    spark: SparkSession, source: str, metric: str = "outbound_clicks", count: int = 10
) -> DataFrame:
    """Return the top ``count`` campaigns by ``metric`` (outbound clicks by default)."""
    return campaigns.top_campaigns(Source(spark, source).campaigns(), metric, count)


def click_to_view_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the drop-off from clicks to landing page views, per campaign and overall."""
    return campaigns.click_to_view_funnel(Source(spark, source).campaigns())


def campaign_cost_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Compute cost per click and cost per result by campaign and result type."""
    return campaigns.campaign_cost_efficiency(Source(spark, source).campaigns())


def campaign_drill_down(spark: SparkSession, source: str) -> DataFrame:
    """Roll up spend, clicks and views by ad account, campaign and month."""
    return campaigns.campaign_drill_down(Source(spark, source).campaigns())


def campaign_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Rank campaigns by cost per result within each result type."""
    return campaigns.campaign_benchmark(Source(spark, source).campaigns())


def campaign_cost_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Find days when a campaign's cost per click was more than double that of its previous week."""
    return campaigns.campaign_cost_spikes(Source(spark, source).raw("raw_campaigns"))
