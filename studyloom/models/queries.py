"""Entry points that fit and apply each model on a source folder, with a time-based holdout."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from studyloom.models import forecast, lift, predictions, segments, suggestions
from studyloom.plans.source import Source

TRAINING_CUTOFF = datetime.date(2025, 1, 1)
FORECAST_CUTOFF = datetime.date(2025, 6, 30)


def forecast_applications(
    spark: SparkSession,
    source: str,
    cutoff: datetime.date = FORECAST_CUTOFF,
    weeks: int = 26,
) -> DataFrame:
    """Return forecast and actual weekly applications per category, starting at ``cutoff``."""
    tables = Source(spark, source)
    applications = tables.applications(fill=[])
    return forecast.forecast_applications(
        applications, tables.opportunities(), cutoff, weeks
    )


def recommend_opportunities(
    spark: SparkSession, source: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five new opportunities for each learner who applied before ``cutoff``."""
    tables = Source(spark, source)
    applications = tables.applications(fill=[])
    return suggestions.recommend_opportunities(
        applications, tables.opportunities(), cutoff
    )


def predict_application_status(
    spark: SparkSession, source: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the status of applications that are missing one or made on or after ``cutoff``."""
    tables = Source(spark, source)
    return predictions.predict_application_status(
        tables.applications(fill=[]), tables.profiles(), tables.opportunities(), cutoff
    )


def predict_landing_page_views(
    spark: SparkSession, source: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict views for report rows that are missing them or not dated before ``cutoff``."""
    raw_campaigns = Source(spark, source).raw("raw_campaigns")
    return predictions.predict_landing_page_views(raw_campaigns, cutoff)


def learner_segments(spark: SparkSession, source: str) -> DataFrame:
    """Assign each learner to one of six segments by the opportunity categories they apply to."""
    return segments.learner_segments(Source(spark, source).master(fill=[]))


def campaign_lift_on_applications(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the incremental sign-ups and applications caused by each campaign."""
    tables = Source(spark, source)
    return lift.campaign_lift_on_applications(
        tables.campaigns(), tables.accounts(), tables.applications(fill=[])
    )
