"""Land incoming CSV files as raw tables in a new source folder."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.jobs.staging import RejectedRowsError, quarantine_table_name
from studyloom.operators.profiling import control_totals
from studyloom.operators.projection import union_labelled
from studyloom.session import run_in_parallel
from studyloom.sources.ad_reports import read_report_files
from studyloom.sources.extracts import read_extract
from studyloom.sources.schemas import LEARNER_SOURCES, RAW_CAMPAIGNS
from studyloom.sources.warehouse import Version, Warehouse

RAW_REPORTS = "raw_campaigns"

_log = logging.getLogger(__name__)


def land_extracts(spark: SparkSession, source: str, target: str) -> Version:
    """Overwrite the five raw tables with the unmodified CSV data in ``<source>/<table>``.

    ``target`` can then be used as the source for the learner jobs.
    """
    with Warehouse(spark, target).publish() as draft:
        write_tasks = [
            partial(
                draft.replace, name, read_extract(spark, f"{source}/{name}", schema)
            )
            for name, schema in LEARNER_SOURCES.items()
        ]
        run_in_parallel(spark, write_tasks)
    return draft


def land_reports(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> Version:
    """Overwrite the raw report table with the unmodified ad report CSV data in ``source``.

    Malformed records and files with an invalid header are quarantined with their file and reason.
    With ``strict``, they raise ``RejectedRowsError`` instead and nothing is published. After a
    successful run, ``target`` can be used as the source for the campaign load.
    """
    records_df = read_report_files(spark, source)
    is_valid = F.isnull("reason")
    rejected_df = records_df.filter(~is_valid).select("file", "record", "reason")
    with Warehouse(spark, target).publish() as draft:
        if rejected_count := draft.replace(
            quarantine_table_name(RAW_REPORTS), rejected_df
        ).count():
            if strict:
                raise RejectedRowsError({RAW_REPORTS: rejected_count})
            _log.warning(
                "%d records are not landed; see %s",
                rejected_count,
                quarantine_table_name(RAW_REPORTS),
            )
        draft.replace(
            RAW_REPORTS, records_df.filter(is_valid).select(*RAW_CAMPAIGNS.names)
        )
    return draft


def landed_totals(version: Version) -> DataFrame:
    """Return control totals for every landed column, to reconcile against the source system."""
    totals = {name: control_totals(version.read(name)) for name in LEARNER_SOURCES}
    return union_labelled(totals, "table_name")
