"""Merge account updates into existing tables incrementally, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.jobs.refresh import MASTER, assign_master_row_numbers, read_staged_tables
from studyloom.jobs.staging import quarantine_table_name, load_fill_values
from studyloom.operators.cleaning import TableCleaner
from studyloom.operators.keys import select_rows_to_upsert
from studyloom.operators.projection import union_labelled
from studyloom.operators.skew import salted_lookup_join
from studyloom.plans.account_versions import (
    ACCOUNT_UPDATES,
    RECENCY_COLUMNS,
    location_history,
)
from studyloom.plans.learner_rules import ACCOUNTS
from studyloom.plans.master import (
    ACCOUNT_DETAIL_COLUMNS,
    MASTER_KEY,
    master_rows,
    filter_to_learners,
)
from studyloom.session import run_in_parallel
from studyloom.sources.scratch import materialize
from studyloom.sources.tables import read_input
from studyloom.sources.warehouse import Draft, Version, Warehouse

MASTER_CHANGES = "master_changes"
LOCATION_HISTORY = "location_history"


def merge_account_updates(spark: SparkSession, source: str, target: str) -> Version:
    """Merge account updates into the staged accounts and, if it exists, the master table.

    Updates may arrive out of order or more than once. Only changed rows are written, and
    ``master_changes`` lists the learners whose master rows changed in this run.
    """
    with Warehouse(spark, target).publish() as draft:
        updated_df = _merge_into_accounts(
            draft, read_input(spark, source, "account_updates")
        )
        if MASTER in draft:
            _merge_into_master(draft, updated_df)
    return draft


def publish_location_history(spark: SparkSession, source: str, target: str) -> Version:
    """Rebuild each learner's location history from the original accounts and all their updates."""
    raw_df = read_input(spark, source, "raw_accounts")
    fill_values = ACCOUNTS.fill_values(raw_df)
    accounts_cleaner = TableCleaner(raw_df, ACCOUNTS, fill_values)
    updates_cleaner = TableCleaner(
        read_input(spark, source, "account_updates"), ACCOUNT_UPDATES, fill_values
    )
    with Warehouse(spark, target).publish() as draft:
        draft.replace(
            LOCATION_HISTORY,
            location_history(accounts_cleaner.loaded(), updates_cleaner.loaded()),
        )
    return draft


def _merge_into_accounts(draft: Draft, raw_updates_df: DataFrame) -> DataFrame:
    """Upsert each account's latest update unless it is stale, and return the upserted rows."""
    fill_values = load_fill_values(draft, "accounts")
    updates_df, rejected_df = TableCleaner(
        raw_updates_df, ACCOUNT_UPDATES, fill_values
    ).split()
    existing_df = draft.read("accounts")
    if "update_id" not in existing_df.columns:
        existing_df = existing_df.withColumn("update_id", F.lit(None).cast("bigint"))

    def upsert_updates() -> DataFrame:
        upserts_df = select_rows_to_upsert(
            updates_df.select(*existing_df.columns),
            existing_df,
            ["user_id"],
            RECENCY_COLUMNS,
        )
        return draft.upsert("accounts", upserts_df, ["user_id"])

    def quarantine_rejects() -> DataFrame:
        return draft.upsert(
            quarantine_table_name("account_updates"), rejected_df, ["update_id"]
        )

    updated_df, _ = run_in_parallel(draft.spark, [upsert_updates, quarantine_rejects])
    return updated_df


def _merge_into_master(draft: Draft, accounts_df: DataFrame) -> None:
    """Apply account updates to the master table, preserving existing surrogate keys."""
    master_df = draft.read(MASTER)
    details_struct = F.struct(*ACCOUNT_DETAIL_COLUMNS)
    current_df = accounts_df.select(
        F.col("user_id").alias("learner_id"), details_struct.alias("current")
    )
    matched_df = materialize(
        salted_lookup_join(master_df, current_df, "learner_id", spread_by=[MASTER_KEY])
    )
    stale_df = matched_df.filter(details_struct != F.col("current"))
    updates_df = (
        stale_df.drop(*ACCOUNT_DETAIL_COLUMNS)
        .select("*", "current.*")
        .select(*master_df.columns)
    )

    # Learners not yet in the master may have applications excluded only by a missing account.
    existing_ids_df = matched_df.select("learner_id").distinct()
    new_ids_df = materialize(
        current_df.select("learner_id").join(existing_ids_df, "learner_id", "left_anti")
    )
    new_rows_df = master_rows(
        filter_to_learners(read_staged_tables(draft), new_ids_df, "learner_id")
    )
    inserts_df = assign_master_row_numbers(draft, new_rows_df)

    summary_df = (
        union_labelled({"update": updates_df, "insert": inserts_df}, "change_type")
        .groupBy("learner_id", "change_type", *ACCOUNT_DETAIL_COLUMNS)
        .agg(F.count("*").alias("master_rows"))
    )
    write_tasks = [
        lambda: draft.upsert(MASTER, updates_df.unionByName(inserts_df), [MASTER_KEY]),
        lambda: draft.replace(MASTER_CHANGES, summary_df),
    ]
    run_in_parallel(draft.spark, write_tasks)
