"""Campaign load job: clean ad report rows and append them to the campaign table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from studyloom.jobs.staging import (
    quarantine_table_name,
    require_no_rejects,
    save_fill_values,
)
from studyloom.operators.cleaning import TableCleaner
from studyloom.operators.keys import duplicate_groups
from studyloom.operators.profiling import compute_load_metrics
from studyloom.operators.projection import union_labelled
from studyloom.plans.campaign_rules import CAMPAIGNS
from studyloom.session import run_in_parallel
from studyloom.sources.tables import read_input
from studyloom.sources.warehouse import Draft, Version, Warehouse

CAMPAIGN_TABLE = "campaigns"
CAMPAIGN_DUPLICATES = "campaign_duplicates"


def load_campaigns(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    load_id: str | None = None,
) -> Version:
    """Clean the source's report rows and append them atomically to the campaign table.

    Rows are not deduplicated against the existing table, so a rerun is idempotent only if it uses
    the same ``load_id``. With ``strict``, any rejected row raises ``RejectedRowsError``.
    """
    with Warehouse(spark, target).publish() as draft:
        append_campaigns(
            draft, read_input(spark, source, "raw_campaigns"), strict, load_id
        )
    return draft


def append_campaigns(
    draft: Draft, raw_df: DataFrame, strict: bool = False, load_id: str | None = None
) -> None:
    """Clean and append ``raw_df`` as one batch, skipping it if ``load_id`` was already loaded."""
    if load_id is not None:
        load_key = f"{CAMPAIGN_TABLE}:{load_id}"
        if load_key in draft.loads:
            return
        draft.loads[load_key] = 0
    _write_load(draft, draft.append, raw_df, strict)


def replace_campaigns(draft: Draft, raw_df: DataFrame, strict: bool = False) -> None:
    """Clean ``raw_df`` and overwrite both the campaign table and its quarantine table."""
    _write_load(draft, draft.replace, raw_df, strict)


def publish_duplicates(spark: SparkSession, target: str) -> Version:
    """Publish the campaign table's duplicate rows, such as those caused by overlapping loads."""
    with Warehouse(spark, target).publish() as draft:
        draft.replace(CAMPAIGN_DUPLICATES, duplicate_groups(draft.read(CAMPAIGN_TABLE)))
    return draft


def audit_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, duplicates and nulls in imputed columns for each named load stage."""
    imputed_columns = list(CAMPAIGNS.statistics)
    metrics = {
        stage: compute_load_metrics(df, imputed_columns) for stage, df in stages.items()
    }
    return union_labelled(metrics, "stage")


def _write_load(
    draft: Draft,
    write: Callable[[str, DataFrame], DataFrame],
    raw_df: DataFrame,
    strict: bool,
) -> None:
    fill_values = CAMPAIGNS.fill_values(raw_df)
    valid_df, rejected_df = TableCleaner(raw_df, CAMPAIGNS, fill_values).split()
    write_tasks = [
        lambda: write(quarantine_table_name(CAMPAIGN_TABLE), rejected_df),
        lambda: write(CAMPAIGN_TABLE, valid_df),
        lambda: save_fill_values(draft, CAMPAIGN_TABLE, fill_values),
    ]
    quarantine_df, *_ = run_in_parallel(draft.spark, write_tasks)
    if strict:
        require_no_rejects({CAMPAIGN_TABLE: quarantine_df})
