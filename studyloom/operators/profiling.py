"""Data quality profiling for any table. Each profile covers all its columns in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.functions.predicates import is_blank, is_null_text
from studyloom.functions.text import normalize_case, text_shape
from studyloom.operators.cleaning import TableRules, rejected_value
from studyloom.operators.imputation import Mode
from studyloom.operators.ordering import top_rows
from studyloom.operators.projection import constant_row, unpivot_columns, union_all
from studyloom.operators.statistics import most_frequent, sum_or_zero, value_counts


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's count of SQL nulls as ``<column>_nulls``."""
    return df.agg(
        *(F.count_if(F.isnull(column)).alias(f"{column}_nulls") for column in columns)
    )


def compute_load_metrics(df: DataFrame, null_columns: Sequence[str]) -> DataFrame:
    """Return one row of load validation metrics: row, null and duplicate group counts."""
    return value_counts(df, df.columns).agg(
        sum_or_zero("row_count").alias("row_count"),
        *(
            _count_rows_where(F.isnull(column)).alias(f"{column}_nulls")
            for column in null_columns
        ),
        F.count_if(F.col("row_count") > 1).alias("duplicate_groups"),
    )


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Break down each column's row count into nulls, blanks, NULL strings and populated values."""
    value = F.col("raw_value")
    is_present = ~is_blank(value) & ~is_null_text(value)
    by_column = _count_column_values(df).groupBy("column_name")
    return by_column.agg(
        F.sum("row_count").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(value.isNotNull() & is_blank(value)).alias("blank_count"),
        _count_rows_where(value.isNotNull() & is_null_text(value)).alias(
            "text_null_count"
        ),
        _count_rows_where(is_present).alias("present_count"),
        F.count_if(is_present).alias("distinct_present"),
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals to detect values lost, trimmed or altered in a transfer."""
    value = F.col("raw_value")
    by_column = _count_column_values(df).groupBy("column_name")
    return by_column.agg(
        F.sum("row_count").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(value == "").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        sum_or_zero(F.length(value) * F.col("row_count")).alias("total_chars"),
    )


def value_frequencies(df: DataFrame, columns: Sequence[str], count: int) -> DataFrame:
    """Return each column's ``count`` most frequent values and their share of its non-null rows."""
    counts = value_counts(unpivot_columns(df, columns), ["column_name", "raw_value"])
    top_values = top_rows(
        counts, [F.desc("row_count"), "raw_value"], count, by=["column_name"]
    )
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    share = safe_divide("row_count", "total").alias("share")
    return top_values.join(totals, "column_name").select(
        "column_name", "rank_no", "raw_value", "row_count", share
    )


def value_shapes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per text pattern in each column, with the minimum value as an example."""
    return (
        unpivot_columns(df, columns)
        .groupBy("column_name", text_shape(F.col("raw_value")).alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("raw_value").alias("example"))
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values with multiple spellings that differ only in case or surrounding whitespace."""
    value = F.col("raw_value")
    return (
        value_counts(unpivot_columns(df, columns), ["column_name", "raw_value"])
        .groupBy("column_name", normalize_case(value).alias("clean_value"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("row_count").alias("row_count"),
            most_frequent(value).alias("top_spelling"),
            F.max("row_count").alias("top_rows"),
        )
        .filter(F.col("spellings") > 1)
    )


def key_violations(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Find null or duplicate cleaned keys among the rows that pass the filter in ``rules``.

    ``distinct_rows`` is 1 when a key's raw rows are all exact duplicates.
    """
    key = rules[rules.key].clean(F.col(rules.key)).alias("key_value")
    return (
        value_counts(rules.keep(raw), raw.columns)
        .groupBy(key)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.isnull("key_value") | (F.col("row_count") > 1))
    )


def conversion_failures(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Return the raw values that cause ``rules`` to reject a row, with their row counts."""
    rejecting_rules = [rule for rule in rules.columns if rule.can_reject]
    failures = unpivot_columns(
        rules.keep(raw), {rule.name: rejected_value(rule) for rule in rejecting_rules}
    )
    return value_counts(failures, ["column_name", "raw_value"])


def mode_fill_impact(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Compute the mode's share of each mode-imputed column before and after imputation."""
    imputed_columns = [
        rule.name for rule in rules.columns if isinstance(rule.fill, Mode)
    ]
    metrics = []
    for name, fill_value in rules.fill_values(raw, imputed_columns).items():
        is_missing = rules[name].missing(F.col(name))
        cleaned = rules[name].clean(F.col(name))
        metrics.append(
            F.struct(
                F.lit(name).alias("column_name"),
                fill_value.cast("string").alias("fill_value"),
                F.count("*").alias("row_count"),
                F.count_if(is_missing).alias("filled_rows"),
                F.count_if(~is_missing & (cleaned == fill_value)).alias("stated_rows"),
            )
        )
    total = F.col("row_count")
    imputed = F.col("filled_rows")
    observed = F.col("stated_rows")
    shares = {
        "share_before": safe_divide(observed, total - imputed),
        "share_after": safe_divide(observed + imputed, total),
    }
    return _aggregate_to_rows(raw, metrics).withColumns(shares)


def count_check_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Count the checked (condition non-null) and failed (condition true) rows for each check."""
    metrics = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count(is_failure).alias("checked_rows"),
            F.count_if(is_failure).alias("failed_rows"),
        )
        for name, is_failure in checks.items()
    ]
    return _aggregate_to_rows(df, metrics)


def _aggregate_to_rows(df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass and return each as a row."""
    return df.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))


def _count_column_values(df: DataFrame) -> DataFrame:
    """Count each column's values as strings, nulls included; empty input still lists every column."""
    string_df = df.select(*(F.col(column).cast("string") for column in df.columns))
    unpivoted = string_df.unpivot([], df.columns, "column_name", "raw_value")
    column_names = F.explode(F.lit(df.columns)).alias("column_name")
    zero_counts = constant_row(
        df.sparkSession, column_names, F.lit(0).alias("row_count")
    )
    return union_all([value_counts(unpivoted, unpivoted.columns), zero_counts])


def _count_rows_where(condition: Column) -> Column:
    """Sum value counts to get the number of source rows matching ``condition``."""
    return sum_or_zero(F.when(condition, F.col("row_count")))
