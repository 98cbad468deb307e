"""Filters and joins on cleaned applications, shared by reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.predicates import has_text
from studyloom.operators.skew import salted_lookup_join
from studyloom.sources.schemas import RAW_APPLICATIONS

APPLICATION_COLUMNS = tuple(RAW_APPLICATIONS.names)


def drop_imputed_dates(applications: DataFrame) -> DataFrame:
    """Drop applications with an imputed timestamp, since they would all fall on the latest day."""
    return applications.filter(~F.col("date_filled"))


def drop_missing_learners(applications: DataFrame) -> DataFrame:
    """Drop applications with a missing learner key (``enrollment_id``)."""
    return applications.filter(has_text(F.col("enrollment_id")))


def rename_opportunity_key(applications: DataFrame) -> DataFrame:
    """Rename the source's ``learner_id``, which holds the opportunity key, to ``opportunity_id``."""
    return applications.withColumnRenamed("learner_id", "opportunity_id")


def join_opportunity_category(
    applications: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Inner join applications to opportunities on ``opportunity_id`` to add ``category``."""
    lookup_df = opportunities.select("opportunity_id", "category")
    fact_df = rename_opportunity_key(applications)
    return salted_lookup_join(
        fact_df, lookup_df, "opportunity_id", spread_by=["apply_date"]
    )


def join_applicants(
    applications: DataFrame, learners: DataFrame, learner_key: str, how: str = "inner"
) -> DataFrame:
    """Join applications to a table with one row per ``learner_key``, salting hot learner keys."""
    lookup_df = learners.withColumnRenamed(learner_key, "enrollment_id")
    return salted_lookup_join(
        applications, lookup_df, "enrollment_id", spread_by=["apply_date"], how=how
    )
