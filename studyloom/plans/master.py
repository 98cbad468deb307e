"""The master table: one row per application that has an account, profile, cohort and opportunity.

Join keys are case- and whitespace-sensitive, and duplicate applications are preserved. The cohort
and opportunity catalogues are usually small enough for Spark to broadcast. The learner tables never
are, so only that join shuffles the applications. Every shuffle join salts its hot keys.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import add_surrogate_key
from studyloom.operators.skew import (
    find_keys_to_salt,
    salted_lookup_join,
    salted_lookup_joins,
)
from studyloom.sources.schemas import MASTER_SCHEMA

MASTER_KEY = "index_no"
ACCOUNT_DETAIL_COLUMNS = ("gender", "birthdate", "city", "state")
MASTER_COLUMNS = tuple(name for name in MASTER_SCHEMA.names if name != MASTER_KEY)
DIMENSION_MATCH_FLAGS = ("has_account", "has_profile", "has_cohort", "has_opportunity")


class LearnerTables(NamedTuple):
    """The five cleaned tables used to build the master table.

    ``busy_learners`` holds the hot learner keys in the applications, if already computed.
    """

    accounts: DataFrame
    profiles: DataFrame
    applications: DataFrame
    cohorts: DataFrame
    opportunities: DataFrame
    busy_learners: Sequence[str] | None = None


def filter_to_learners(
    tables: LearnerTables, learners: DataFrame, key: str
) -> LearnerTables:
    """Filter accounts, profiles and applications to the given learners before joining.

    If ``learners`` is a small materialized table, Spark broadcasts it and shuffles only the
    matching rows.
    """

    def semi_join(df: DataFrame, column: str) -> DataFrame:
        return lookup_join(df, learners.select(key), {column: key}, "left_semi")

    return tables._replace(
        accounts=semi_join(tables.accounts, "user_id"),
        profiles=semi_join(tables.profiles, "learner_id"),
        applications=semi_join(tables.applications, "enrollment_id"),
    )


def rename_application_keys(applications: DataFrame) -> DataFrame:
    """Rename the three foreign keys in the applications to match the dimension tables."""
    return (
        applications.withColumnRenamed("learner_id", "opportunity_id")
        .withColumnRenamed("enrollment_id", "learner_id")
        .withColumnRenamed("assigned_cohort", "cohort_code")
    )


def join_accounts(
    profiles: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join profiles to accounts. Both join keys are unique, giving one row per learner."""
    return profiles.join(
        accounts.withColumnRenamed("user_id", "learner_id"), "learner_id", how
    )


def join_applications(
    learners: DataFrame,
    applications: DataFrame,
    how: str = "inner",
    hot_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Join applications to learners on ``learner_id``, salting hot keys."""
    renamed = rename_application_keys(applications)
    return salted_lookup_join(
        renamed, learners, "learner_id", ["apply_date"], how, hot_keys
    )


def join_cohorts(
    applications: DataFrame, cohorts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join applications to cohorts. The application keys must already be renamed."""
    return _join_catalogues(applications, {"cohort_code": cohorts}, how, applications)


def join_opportunities(
    applications: DataFrame, opportunities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join applications to opportunities. The application keys must already be renamed."""
    return _join_catalogues(
        applications, {"opportunity_id": opportunities}, how, applications
    )


def master_rows(tables: LearnerTables) -> DataFrame:
    """Build the master table without its surrogate key, which no report needs."""
    learners = join_accounts(tables.profiles, tables.accounts)
    return _join_dimensions(learners, tables, "inner").select(*MASTER_COLUMNS)


def build_numbered_master(tables: LearnerTables) -> DataFrame:
    """Build the master table with its surrogate key.

    Adding the key materializes the rows, so the catalogue columns are joined afterwards. Rows stay
    in the join's output order, where repeated learner attributes compress well.
    """
    applications = rename_application_keys(tables.applications)
    lookups = [
        tables.profiles,
        tables.accounts.withColumnRenamed("user_id", "learner_id"),
    ]
    hot_keys = tables.busy_learners
    joined = salted_lookup_joins(
        applications, lookups, "learner_id", ["apply_date"], hot=hot_keys
    )
    matched = _join_catalogues(
        joined, _catalogues_by_key(tables), "left_semi", applications
    )
    base_cols = [
        name for name in matched.columns if name in (*MASTER_COLUMNS, "opportunity_id")
    ]
    numbered = add_surrogate_key(matched.select(*base_cols), MASTER_KEY)
    enriched = _join_catalogues(numbered, _catalogues_by_key(tables), "inner", numbered)
    return enriched.select(*MASTER_SCHEMA.names)


def flag_dimension_matches(tables: LearnerTables) -> DataFrame:
    """Left-join applications to the four dimensions and add a match flag for each."""
    match_flag = F.lit(True)
    flagged = tables._replace(
        accounts=tables.accounts.withColumn("has_account", match_flag),
        profiles=tables.profiles.withColumn("has_profile", match_flag),
        cohorts=tables.cohorts.withColumn("has_cohort", match_flag),
        opportunities=tables.opportunities.withColumn("has_opportunity", match_flag),
    )
    learners = join_accounts(flagged.profiles, flagged.accounts, "full")
    return _join_dimensions(learners, flagged, "left").fillna(
        False, list(DIMENSION_MATCH_FLAGS)
    )


def _join_dimensions(learners: DataFrame, tables: LearnerTables, how: str) -> DataFrame:
    joined = join_applications(learners, tables.applications, how, tables.busy_learners)
    applications = rename_application_keys(tables.applications)
    return _join_catalogues(joined, _catalogues_by_key(tables), how, applications)


def _catalogues_by_key(tables: LearnerTables) -> dict[str, DataFrame]:
    return {"cohort_code": tables.cohorts, "opportunity_id": tables.opportunities}


def _join_catalogues(
    df: DataFrame,
    catalogues: Mapping[str, DataFrame],
    how: str,
    applications: DataFrame,
) -> DataFrame:
    """Join ``df`` to each catalogue, salting hot keys.

    Hot keys are detected in ``applications``, which is cheaper to scan than the joined rows.
    """
    for key, catalogue in catalogues.items():
        hot_keys = find_keys_to_salt(applications, F.col(key), catalogue)
        df = salted_lookup_join(
            df, catalogue, key, ["learner_id", "apply_date"], how, hot_keys
        )
    return df
