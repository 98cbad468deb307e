"""Jobs that ingest ad report export files and merge daily restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.jobs.staging import quarantine_table_name
from studyloom.operators.joins import lookup_join
from studyloom.operators.keys import select_rows_to_upsert
from studyloom.session import run_in_parallel
from studyloom.sources.ad_reports import (
    parse_exports,
    rejected_lines,
    select_valid_records,
)
from studyloom.sources.scratch import materialize
from studyloom.sources.tables import read_input
from studyloom.sources.warehouse import Draft, Version, Warehouse

EXPORT_RECORDS = "export_records"
RESTATED_CAMPAIGNS = "restated_campaigns"

_REPORT_KEY = ("account_key", "campaign_key", "reporting_starts")
# Lineage columns and their types, in the sort order used to determine the latest record.
_LINEAGE_COLUMNS = {
    "exported_at": "timestamp_ntz",
    "export_id": "bigint",
    "line_no": "int",
}


def ingest_exports(spark: SparkSession, source: str, target: str) -> Version:
    """Append valid records from unprocessed export files and quarantine malformed lines."""
    exports_df = read_input(spark, source, "campaign_exports")
    with Warehouse(spark, target).publish() as draft:
        parsed_df = materialize(
            parse_exports(claim_new_exports(draft, exports_df, EXPORT_RECORDS))
        )
        write_tasks = [
            lambda: draft.append(EXPORT_RECORDS, select_valid_records(parsed_df)),
            lambda: draft.append(
                quarantine_table_name(EXPORT_RECORDS), rejected_lines(parsed_df)
            ),
        ]
        run_in_parallel(spark, write_tasks)
    return draft


def claim_new_exports(draft: Draft, exports_df: DataFrame, table: str) -> DataFrame:
    """Return the exports not yet ingested into ``table`` and mark them as processed.

    The processed-file ledger is published atomically with the table, so a failed run marks nothing.
    """
    ledger_table = f"{table}_files"
    if ledger_table in draft:
        exports_df = lookup_join(
            exports_df, draft.read(ledger_table), ["export_id"], "left_anti"
        )
    draft.append(ledger_table, exports_df.select("export_id").distinct())
    return exports_df


def merge_restatements(spark: SparkSession, source: str, target: str) -> Version:
    """Upsert the latest record per account, campaign and day, replacing all rows with that key.

    The table is initialized from the source's raw report rows. Each merged row stores its lineage,
    so the merge is idempotent and independent of file arrival order.
    """
    exports_df = read_input(spark, source, "campaign_exports")
    key_columns = ("ad_account_name", "campaign_name", "reporting_starts")
    with Warehouse(spark, target).publish() as draft:
        read_tasks = [
            lambda: materialize(parse_exports(exports_df, required=key_columns)),
            lambda: _read_restated_campaigns(draft, source),
        ]
        parsed_df, existing_df = run_in_parallel(spark, read_tasks)
        previously_merged_df = existing_df.filter(F.isnotnull("export_id"))
        incoming_df = _with_report_key(select_valid_records(parsed_df)).select(
            *existing_df.columns
        )
        upserts_df = select_rows_to_upsert(
            incoming_df, previously_merged_df, _REPORT_KEY, list(_LINEAGE_COLUMNS)
        )
        quarantine_table = quarantine_table_name(RESTATED_CAMPAIGNS)
        write_tasks = [
            lambda: draft.upsert(RESTATED_CAMPAIGNS, upserts_df, _REPORT_KEY),
            lambda: draft.upsert(
                quarantine_table, rejected_lines(parsed_df), ["export_id", "line_no"]
            ),
        ]
        run_in_parallel(spark, write_tasks)
    return draft


def _read_restated_campaigns(draft: Draft, source: str) -> DataFrame:
    if RESTATED_CAMPAIGNS not in draft:
        null_lineage = {
            name: F.lit(None).cast(dtype) for name, dtype in _LINEAGE_COLUMNS.items()
        }
        raw_df = read_input(draft.spark, source, "raw_campaigns")
        draft.replace(
            RESTATED_CAMPAIGNS, _with_report_key(raw_df.withColumns(null_lineage))
        )
    return draft.read(RESTATED_CAMPAIGNS)


def _with_report_key(df: DataFrame) -> DataFrame:
    """Add upper-cased account and campaign keys, since name casing varies between files."""
    key_exprs = {
        "account_key": F.upper("ad_account_name"),
        "campaign_key": F.upper("campaign_name"),
    }
    return df.withColumns(key_exprs)
