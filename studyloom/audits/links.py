"""Referential integrity audits for the learner tables, whose inner joins drop rows silently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.functions.text import normalize_case
from studyloom.operators.joins import lookup_join, with_totals
from studyloom.operators.projection import unpivot_columns, union_all
from studyloom.plans.master import (
    DIMENSION_MATCH_FLAGS,
    LearnerTables,
    flag_dimension_matches,
)
from studyloom.sources.scratch import materialize

# Maps each link to its (foreign key, referenced primary key), as labelled in ``_count_keys``.
LINKS = {
    "application_account": ("applicant", "account"),
    "application_profile": ("applicant", "profile"),
    "application_cohort": ("assigned_cohort", "cohort"),
    "application_opportunity": ("chosen_opportunity", "opportunity"),
    "profile_account": ("profile", "account"),
    "account_profile": ("account", "profile"),
}


def join_loss_audit(tables: LearnerTables) -> DataFrame:
    """Count applications by which dimensions they match; the master table requires all four."""
    flagged = flag_dimension_matches(tables)
    counts = flagged.groupBy(*DIMENSION_MATCH_FLAGS).agg(
        F.count("*").alias("applications")
    )
    share = safe_divide("applications", "total").alias("share")
    return with_totals(counts, "applications", total=[]).select(*counts.columns, share)


def orphan_keys(tables: LearnerTables) -> DataFrame:
    """Find orphan keys per link, flagged ``repairable`` if only case or padding prevents a match."""
    normalized_key = normalize_case(F.col("key_value"))
    key_counts = materialize(_count_keys(tables)).withColumn(
        "loose_key", normalized_key
    )
    unmatched_counts = [
        F.when(F.col(target) == 0, F.col(source)).alias(link)
        for link, (source, target) in LINKS.items()
    ]
    orphans = key_counts.unpivot(
        ["key_value", "loose_key"], unmatched_counts, "link", "row_count"
    )
    normalized_matches = key_counts.groupBy("loose_key").agg(
        *((F.max(target) > 0).alias(link) for link, (_, target) in LINKS.items())
    )
    repairable = F.coalesce(
        *(F.when(F.col("link") == link, F.col(link)) for link in LINKS)
    )
    joined = lookup_join(
        orphans.filter(F.col("row_count") > 0), normalized_matches, ["loose_key"]
    )
    return joined.select(
        "link", "key_value", "row_count", repairable.alias("repairable")
    )


def _count_keys(tables: LearnerTables) -> DataFrame:
    """Return one row per key with its count in each key column, using one shuffle for all links."""
    foreign_keys = {
        "applicant": F.col("enrollment_id"),
        "assigned_cohort": F.col("assigned_cohort"),
        "chosen_opportunity": F.col("learner_id"),
    }
    keys = union_all(
        [
            unpivot_columns(tables.applications, foreign_keys),
            unpivot_columns(tables.accounts, {"account": F.col("user_id")}),
            unpivot_columns(tables.profiles, {"profile": F.col("learner_id")}),
            unpivot_columns(tables.cohorts, {"cohort": F.col("cohort_code")}),
            unpivot_columns(
                tables.opportunities, {"opportunity": F.col("opportunity_id")}
            ),
        ]
    )
    columns = sorted({column for key_pair in LINKS.values() for column in key_pair})
    counts = (
        F.count_if(F.col("column_name") == column).alias(column) for column in columns
    )
    return keys.groupBy(F.col("raw_value").alias("key_value")).agg(*counts)
