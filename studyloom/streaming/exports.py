"""Streaming ingestion and data quality metrics for ad report files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from studyloom.functions.dates import truncate_to_month
from studyloom.jobs.exports import claim_new_exports
from studyloom.jobs.staging import quarantine_table_name
from studyloom.operators.cleaning import TableCleaner
from studyloom.operators.imputation import with_group_fill_values
from studyloom.operators.projection import union_all
from studyloom.operators.statistics import sum_or_zero
from studyloom.plans.campaign_rules import CAMPAIGNS
from studyloom.session import run_in_parallel
from studyloom.sources.ad_reports import (
    parse_exports,
    rejected_lines,
    select_valid_records,
)
from studyloom.sources.schemas import CAMPAIGN_EXPORTS, RAW_CAMPAIGNS
from studyloom.sources.scratch import materialize
from studyloom.sources.warehouse import Draft
from studyloom.streaming.sinks import publish_batches

EXPORTED_CAMPAIGNS = "exported_campaigns"
EXPORT_LINES = "export_lines"
EXPORT_QUALITY = "export_quality"

_LOADED_SCHEMA = StructType([CAMPAIGN_EXPORTS["export_id"], *RAW_CAMPAIGNS])


def load_arriving_exports(
    campaign_exports: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Clean each ad report file independently and append it once, even if it is redelivered.

    Imputation and deduplication are scoped to one file, so results do not depend on micro-batch
    boundaries. Malformed lines and rejected rows go to separate quarantine tables.
    """
    return publish_batches(
        campaign_exports,
        target,
        EXPORTED_CAMPAIGNS,
        _load_files,
        _LOADED_SCHEMA,
        every=every,
    )


def maintain_export_quality(
    campaign_exports: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of deliveries, files, records, rejected lines and nulls per export month."""
    empty_df = campaign_exports.sparkSession.createDataFrame([], CAMPAIGN_EXPORTS)
    schema = _compute_quality_metrics(empty_df, empty_df).schema
    return publish_batches(
        campaign_exports,
        target,
        EXPORT_QUALITY,
        _update_quality_metrics,
        schema,
        every=every,
    )


def _load_files(draft: Draft, batch: DataFrame) -> None:
    parsed_df = materialize(
        parse_exports(claim_new_exports(draft, batch, EXPORTED_CAMPAIGNS))
    )
    records = select_valid_records(parsed_df).select(*_LOADED_SCHEMA.names)
    records, fill_values = with_group_fill_values(
        records, CAMPAIGNS.statistics, by="export_id"
    )
    cleaned_df, rejected_df = TableCleaner(records, CAMPAIGNS, fill_values).split()
    write_tasks = [
        lambda: draft.append(EXPORTED_CAMPAIGNS, cleaned_df),
        lambda: draft.append(quarantine_table_name(EXPORTED_CAMPAIGNS), rejected_df),
        lambda: draft.append(
            quarantine_table_name(EXPORT_LINES), rejected_lines(parsed_df)
        ),
    ]
    run_in_parallel(draft.spark, write_tasks)


def _update_quality_metrics(draft: Draft, batch: DataFrame) -> None:
    """Add a micro-batch's metrics to the monthly totals.

    All metrics are additive and the table has only one row per month, so it is fully overwritten.
    """
    batch_metrics = _compute_quality_metrics(
        batch, claim_new_exports(draft, batch, EXPORT_QUALITY)
    )
    totals = (
        sum_or_zero(name).alias(name)
        for name in batch_metrics.drop("export_month").columns
    )
    grouped_by_month = (
        draft.read(EXPORT_QUALITY).unionByName(batch_metrics).groupBy("export_month")
    )
    draft.replace(EXPORT_QUALITY, grouped_by_month.agg(*totals))


def _compute_quality_metrics(
    deliveries: DataFrame, new_deliveries: DataFrame
) -> DataFrame:
    """Compute a micro-batch's monthly metrics, counting all deliveries but profiling only new files."""
    month = truncate_to_month("exported_at").alias("export_month")
    is_valid = F.isnull("reason")
    imputed_columns = list(CAMPAIGNS.statistics)
    content_metrics = [
        F.count_if(is_valid).alias("records"),
        F.count_if(~is_valid).alias("rejected_lines"),
        *(
            F.count_if(is_valid & F.isnull(name)).alias(f"{name}_nulls")
            for name in imputed_columns
        ),
    ]
    return union_all(
        [
            deliveries.groupBy(month).agg(F.count("*").alias("deliveries")),
            new_deliveries.groupBy(month).agg(
                F.count_distinct("export_id").alias("files")
            ),
            parse_exports(new_deliveries).groupBy(month).agg(*content_metrics),
        ]
    )
