"""Cleaning rules for account updates, and the location history derived from those updates."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.filters import keep_not_null
from studyloom.operators.keys import keep_latest_per_key
from studyloom.operators.ordering import with_previous_value
from studyloom.operators.projection import union_all
from studyloom.plans.learner_rules import ACCOUNTS

# Updates use the same cleaning rules as accounts, but allow duplicate keys.
ACCOUNT_UPDATES = replace(ACCOUNTS, key=None, required=("user_id",))

# Determines an account's latest version. Full-load rows have no update_id, so updates win ties.
RECENCY_COLUMNS = ("user_last_modified_date", "update_id")

_LOCATION_COLUMNS = ("city", "zip", "state")


def location_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 location history from cleaned accounts and updates.

    Returns one row per account and continuous period at a location. ``valid_to`` is exclusive, and
    null for the current record. Versions without a timestamp are dropped.
    """
    versions = union_all([accounts, updates]).select(
        "user_id",
        F.col("user_last_modified_date").alias("valid_from"),
        "update_id",
        *_LOCATION_COLUMNS
    )
    versions = keep_not_null(versions, "valid_from")
    versions = keep_latest_per_key(
        versions, ["user_id", "valid_from"], ["update_id"]
    ).drop("update_id")

    location = F.struct(*_LOCATION_COLUMNS)
    lagged = with_previous_value(
        versions, location, "previous_place", ["valid_from"], by=["user_id"]
    )
    changes = lagged.filter(~location.eqNullSafe(F.col("previous_place"))).drop(
        "previous_place"
    )
    latest_first = [F.desc("valid_from")]
    history = with_previous_value(
        changes, F.col("valid_from"), "valid_to", latest_first, by=["user_id"]
    )
    return history.select("user_id", "valid_from", "valid_to", *_LOCATION_COLUMNS)
