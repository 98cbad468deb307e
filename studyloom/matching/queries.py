"""Entry points that run account and institution name matching on a source folder."""

from pyspark.sql import DataFrame, SparkSession

from studyloom.matching import accounts, institutions
from studyloom.plans.source import Source


def duplicate_account_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign each account to a cluster of accounts that belong to the same person."""
    return accounts.duplicate_account_clusters(Source(spark, source).accounts())


def institution_name_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Map each institution name to the most frequent spelling among its typo variants."""
    return institutions.institution_name_clusters(Source(spark, source).profiles())


def resolve_institutions(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each raw institution answer to its canonical institution."""
    return institutions.resolve_institutions(Source(spark, source).raw("raw_profiles"))
