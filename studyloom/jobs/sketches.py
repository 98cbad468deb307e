"""Publish daily sketches for estimating distinct learner counts over any date range."""

from pyspark.sql import SparkSession

from studyloom.plans.source import Source
from studyloom.reports.estimates import daily_learner_sketches
from studyloom.sources.warehouse import Version, Warehouse

LEARNER_SKETCHES = "learner_sketches"


def publish_learner_sketches(spark: SparkSession, source: str, target: str) -> Version:
    """Rebuild the sketch table with one mergeable learner sketch per day."""
    applications_df = Source(spark, source).applications(fill=[])
    with Warehouse(spark, target).publish() as draft:
        draft.replace(LEARNER_SKETCHES, daily_learner_sketches(applications_df))
    return draft
