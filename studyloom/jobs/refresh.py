"""Learner refresh job: rebuild five staging tables and the master table in one atomic publish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.jobs.staging import (
    RejectedRowsError,
    quarantine_table_name,
    rejected_rows,
    stage_tables,
)
from studyloom.operators.keys import require_primary_key
from studyloom.operators.ordering import add_surrogate_key
from studyloom.operators.projection import union_all, union_labelled
from studyloom.operators.statistics import row_count, sum_or_zero
from studyloom.plans.learner_rules import STAGING_RULES
from studyloom.plans.master import MASTER_KEY, LearnerTables, build_numbered_master
from studyloom.sources.sifting import EXCLUDED_FLAG
from studyloom.sources.tables import read_input
from studyloom.sources.warehouse import Draft, Version, Warehouse

MASTER = "master"
LEARNER_TABLES = (*STAGING_RULES, MASTER)

_LAST_ROW_NUMBER_KEY = f"numbered:{MASTER}"


def refresh_learners(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> Version:
    """Rebuild all learner tables. If the run fails, the previous version remains readable.

    With ``strict``, any rejected row aborts the refresh with ``RejectedRowsError``.
    """
    with Warehouse(spark, target).publish() as draft:
        write_learner_tables(draft, source, strict)
    return draft


def write_learner_tables(draft: Draft, source: str, strict: bool = False) -> None:
    """Write the staging tables, then join them into the master table and assign surrogate keys."""
    stage_tables(draft, source, list(STAGING_RULES), strict)
    draft.replace(MASTER, build_numbered_master(read_staged_tables(draft)))
    draft.loads.pop(_LAST_ROW_NUMBER_KEY, None)
    require_primary_key(draft.read(MASTER), [MASTER_KEY])


def read_staged_tables(version: Version) -> LearnerTables:
    """Read the five staging tables from ``version``."""
    return LearnerTables(**{name: version.read(name) for name in STAGING_RULES})


def assign_master_row_numbers(
    draft: Draft, df: DataFrame, sifted: bool = False
) -> DataFrame:
    """Assign surrogate keys to ``df``, continuing from the master table's last row number.

    The high-water mark is published with the draft. After a refresh it is the master row count,
    which comes from Parquet metadata without a column scan. With ``sifted``, rows flagged with
    ``EXCLUDED_FLAG`` are not numbered.
    """
    last_key = (
        draft.loads[_LAST_ROW_NUMBER_KEY]
        if _LAST_ROW_NUMBER_KEY in draft.loads
        else draft.read(MASTER).count()
    )
    numbered_df = add_surrogate_key(df, MASTER_KEY, first=last_key + 1, sifted=sifted)
    included_df = numbered_df.filter(~F.col(EXCLUDED_FLAG)) if sifted else numbered_df
    draft.loads[_LAST_ROW_NUMBER_KEY] = last_key + included_df.count()
    return numbered_df


def reconcile_row_counts(version: Version, source: str) -> DataFrame:
    """Return the input, dropped, rejected and loaded row counts for each learner table.

    Staging counts are computed independently from the source, quarantine and published tables,
    so matching totals confirm that the refresh lost no rows.
    """
    counts_by_table = {}
    for name, rules in STAGING_RULES.items():
        raw_df = read_input(version.spark, source, f"raw_{name}")
        counts_df = _count_rows_by_step(raw_df, rules.keep(raw_df), version.read(name))
        counts_by_table[name] = union_all(
            [counts_df, rejected_rows(version.read(quarantine_table_name(name)))]
        )
    master_df = version.read(MASTER)
    counts_by_table[MASTER] = _count_rows_by_step(
        version.read("applications"), master_df, master_df
    )
    all_counts_df = union_labelled(counts_by_table, "table_name")
    return all_counts_df.groupBy("table_name").agg(
        F.sum("input_rows").alias("input_rows"),
        (F.sum("input_rows") - F.sum("kept_rows")).alias("dropped_rows"),
        sum_or_zero("rejected_rows").alias("rejected_rows"),
        F.sum("loaded_rows").alias("loaded_rows"),
    )


def try_strict_refresh(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Attempt a strict refresh of a populated warehouse; report rejects and the visible version."""
    blocking_rows = {}
    try:
        refresh_learners(spark, source, target, strict=True)
    except RejectedRowsError as error:
        blocking_rows = error.blocking_rows
    current_version = Warehouse(spark, target).current()
    reports = {
        name: current_version.read(name).agg(
            F.lit(blocking_rows.get(name, 0)).cast("bigint").alias("blocking_rows"),
            F.lit(current_version.number).alias("visible_run"),
            F.count("*").alias("visible_rows"),
        )
        for name in LEARNER_TABLES
    }
    return union_labelled(reports, "table_name")


def _count_rows_by_step(
    source: DataFrame, filtered_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    steps = {"input_rows": source, "kept_rows": filtered_df, "loaded_rows": loaded_df}
    return union_all(row_count(df, name) for name, df in steps.items())
