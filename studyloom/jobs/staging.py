"""Load raw learner tables into typed, keyed staging tables.

For each table ``<name>``, ``<name>_quarantine`` stores rejected rows with their reasons, and
``<name>_fills`` stores the imputation values reused by later merges and streams. Tables without
a key also track their source files so that streaming jobs do not ingest them again.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators.cleaning import TableCleaner
from studyloom.operators.imputation import FillValues
from studyloom.operators.joins import collect_as_literals, lookup_join
from studyloom.operators.projection import constant_row, alias_columns, union_labelled
from studyloom.operators.statistics import sum_or_zero, sums
from studyloom.plans.learner_rules import STAGING_RULES
from studyloom.session import run_in_parallel
from studyloom.sources.sifting import retained_partition_path
from studyloom.sources.tables import read_input
from studyloom.sources.warehouse import Draft, Version, Warehouse

_SOURCE_FILE = "source_file"


class RejectedRowsError(RuntimeError):
    """Raised when a strict load encounters rejected rows. Nothing is published."""

    def __init__(self, blocking_rows: Mapping[str, int]) -> None:
        self.blocking_rows = dict(blocking_rows)
        summary = ", ".join(
            f"{count} in {name}" for name, count in blocking_rows.items() if count
        )
        super().__init__(f"strict load aborted by rejected rows: {summary}")


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for ``table``."""
    return f"{table}_quarantine"


def load_staging(
    spark: SparkSession,
    source: str,
    target: str,
    tables: Sequence[str],
    strict: bool = False,
) -> Version:
    """Overwrite the given staging tables, leaving the others and the master table unchanged."""
    with Warehouse(spark, target).publish() as draft:
        stage_tables(draft, source, tables, strict)
    return draft


def stage_tables(
    draft: Draft, source: str, tables: Sequence[str], strict: bool = False
) -> None:
    """Clean the raw data for ``tables`` and write their staging and quarantine tables.

    With ``strict``, any rejected or duplicate row raises ``RejectedRowsError``, which prevents
    the draft from being published.
    """
    if strict:
        _stage_strictly(draft, source, tables)
    else:
        run_in_parallel(
            draft.spark,
            [partial(_stage_table, draft, source, table) for table in tables],
        )


def require_no_rejects(quarantine_dfs: Mapping[str, DataFrame]) -> None:
    """Raise ``RejectedRowsError`` with complete per-table counts if any rows were rejected."""
    counts = {table: rejected_rows(df) for table, df in quarantine_dfs.items()}
    blocking_rows = dict(union_labelled(counts, "table_name").take(len(counts)))
    if any(blocking_rows.values()):
        raise RejectedRowsError(blocking_rows)


def rejected_rows(quarantine_df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the total number of quarantined input rows."""
    return quarantine_df.agg(sum_or_zero("row_count").alias("rejected_rows"))


def quarantine_reasons(version: Version, tables: Sequence[str]) -> DataFrame:
    """Count rejected input rows by table and reason, using each row's first rejection reason."""
    reason_counts = {
        table: version.read(quarantine_table_name(table))
        .groupBy("reason")
        .agg(*sums("row_count"))
        for table in tables
    }
    return union_labelled(reason_counts, "table_name")


def save_fill_values(draft: Draft, table: str, fill_values: FillValues) -> None:
    """Save a table's fill values so that later rows are imputed consistently."""
    if fill_values:
        draft.replace(
            f"{table}_fills", constant_row(draft.spark, *alias_columns(fill_values))
        )


def load_fill_values(version: Version, table: str) -> FillValues:
    """Load the fill values used in the table's last full load."""
    return collect_as_literals(version.read(f"{table}_fills"))


def with_source_file(raw_df: DataFrame) -> DataFrame:
    """Add a column with each row's source file to a batch or streaming DataFrame."""
    return raw_df.withColumn(_SOURCE_FILE, F.input_file_name())


def filter_unstaged_rows(version: Version, table: str, df: DataFrame) -> DataFrame:
    """Drop rows from files already read by the table's last full load.

    ``df`` must have the column added by ``with_source_file``.
    """
    if f"{table}_files" in version:
        df = lookup_join(
            df, version.read(f"{table}_files"), [_SOURCE_FILE], "left_anti"
        )
    return df.drop(_SOURCE_FILE)


def _stage_strictly(draft: Draft, source: str, tables: Sequence[str]) -> None:
    """Stage tables sequentially until one has rejected rows, then only count rejects for the rest.

    Tables without a key go last, since counting their rejects is much cheaper than staging them.
    """
    quarantine_dfs = {}
    for table in sorted(tables, key=lambda name: not STAGING_RULES[name].key):
        _stage_table(draft, source, table)
        quarantine_dfs[table] = draft.read(quarantine_table_name(table))
        if not quarantine_dfs[table].isEmpty():
            break
    remaining_tables = [table for table in tables if table not in quarantine_dfs]
    tasks = [
        partial(_find_rejects, draft.spark, source, table) for table in remaining_tables
    ]
    quarantine_dfs.update(
        zip(remaining_tables, run_in_parallel(draft.spark, tasks), strict=True)
    )
    require_no_rejects({table: quarantine_dfs[table] for table in tables})


def _find_rejects(spark: SparkSession, source: str, table: str) -> DataFrame:
    raw_df = read_input(spark, source, f"raw_{table}")
    rules = STAGING_RULES[table]
    return (
        TableCleaner(raw_df, rules, rules.fill_values(raw_df, rules.deciding_fills))
        .split()
        .rejected
    )


def _stage_table(draft: Draft, source: str, table: str) -> None:
    raw_df = read_input(draft.spark, source, f"raw_{table}")
    rules = STAGING_RULES[table]
    fill_values = rules.fill_values(raw_df)
    folder = draft.new_folder(table)
    valid_df, rejected_df = TableCleaner(raw_df, rules, fill_values).split(
        f"{draft.location}/{folder}"
    )
    draft.replace(table, valid_df, written=retained_partition_path(folder))
    write_tasks = [
        lambda: draft.replace(quarantine_table_name(table), rejected_df),
        lambda: save_fill_values(draft, table, fill_values),
    ]
    if not rules.key:
        source_files_df = with_source_file(raw_df).select(_SOURCE_FILE).distinct()
        write_tasks.append(lambda: draft.replace(f"{table}_files", source_files_df))
    run_in_parallel(draft.spark, write_tasks)
