"""Cleaned views of a source folder, for ad hoc queries without loading a warehouse first."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators.cleaning import TableCleaner, TableRules
from studyloom.operators.skew import find_hot_keys
from studyloom.plans.campaign_rules import CAMPAIGNS
from studyloom.plans.learner_rules import (
    ACCOUNTS,
    APPLICATIONS,
    COHORTS,
    OPPORTUNITIES,
    PROFILES,
)
from studyloom.plans.master import LearnerTables, master_rows
from studyloom.session import run_in_parallel
from studyloom.sources.tables import read_input


class Source:
    """The tables of a source folder, raw or cleaned on the fly.

    The ``fill`` argument lists the columns to impute and defaults to all. Missing values in other
    columns stay null, which avoids the scans needed to compute their statistics.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def raw(self, name: str) -> DataFrame:
        """Read an input table without cleaning it."""
        return read_input(self._spark, self._folder, name)

    def accounts(self) -> DataFrame:
        """Return cleaned accounts, keyed by ``user_id``."""
        return self._clean("raw_accounts", ACCOUNTS)

    def profiles(self) -> DataFrame:
        """Return cleaned education profiles, keyed by ``learner_id``."""
        return self._clean("raw_profiles", PROFILES)

    def applications(self, fill: Collection[str] | None = None) -> DataFrame:
        """Return cleaned applications, with flags marking the values that were missing."""
        return self._clean("raw_applications", APPLICATIONS, fill)

    def cohorts(self) -> DataFrame:
        """Return cleaned cohorts (runs of an opportunity), keyed by ``cohort_code``."""
        return self._clean("raw_cohorts", COHORTS)

    def opportunities(self) -> DataFrame:
        """Return the cleaned opportunity catalogue, keyed by ``opportunity_id``."""
        return self._clean("raw_opportunities", OPPORTUNITIES)

    def campaigns(self, fill: Collection[str] | None = None) -> DataFrame:
        """Return cleaned, deduplicated ad report rows."""
        return self._clean("raw_campaigns", CAMPAIGNS, fill)

    def learner_tables(self, fill: Collection[str] | None = None) -> LearnerTables:
        """Return all five learner tables, computing their statistics in parallel.

        ``fill`` applies only to applications. Their cohort is always imputed, as it is a join key.
        """
        fill_cols = None if fill is None else ["assigned_cohort", *fill]
        load_applications = partial(self.applications, fill_cols)
        tasks = [
            self.accounts,
            self.profiles,
            load_applications,
            self.cohorts,
            self.opportunities,
        ]
        return LearnerTables(
            *run_in_parallel(self._spark, [*tasks, self._busy_learners])
        )

    def master(self, fill: Collection[str] | None = None) -> DataFrame:
        """Return the master table: applications inner-joined to all four dimensions."""
        return master_rows(self.learner_tables(fill))

    def _busy_learners(self) -> list[str]:
        """Find hot learner keys from the raw key column, far cheaper than cleaning the table."""
        learner_key = APPLICATIONS["enrollment_id"].clean(F.col("enrollment_id"))
        return find_hot_keys(self.raw("raw_applications"), learner_key)

    def _clean(
        self, name: str, rules: TableRules, fill: Collection[str] | None = None
    ) -> DataFrame:
        raw = self.raw(name)
        return TableCleaner(raw, rules, rules.fill_values(raw, fill)).loaded()
