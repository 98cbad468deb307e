"""Row filters for missing values, placeholders and dashboard selections."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.predicates import (
    all_of,
    is_blank,
    is_null_text,
    is_placeholder,
    matches,
)


def keep_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows in which none of ``columns`` is null."""
    return df.filter(all_of(F.col(column).isNotNull() for column in columns))


def keep_not_null_text(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is null or the string NULL (case-insensitive); blanks are kept."""
    return df.filter(~is_null_text(F.col(column)))


def keep_not_in(df: DataFrame, column: str, tokens: Sequence[str]) -> DataFrame:
    """Drop rows whose trimmed value is null or one of ``tokens`` (case-sensitive)."""
    return df.filter(~is_placeholder(F.col(column), tokens))


def keep_not_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is null or blank; the string NULL is kept."""
    return require_fields(df, [column])


def keep_matching(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose value fully matches ``pattern``."""
    return df.filter(matches(F.col(column), pattern))


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows in which none of ``columns`` is null or blank."""
    return df.filter(all_of(~is_blank(F.col(column)) for column in columns))


def drop_all_missing(
    df: DataFrame, tests: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Drop rows in which every column in ``tests`` satisfies its missing-value predicate."""
    return df.filter(
        ~all_of(is_missing(F.col(column)) for column, is_missing in tests.items())
    )


def drop_all_placeholder(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str]
) -> DataFrame:
    """Drop rows in which each of ``columns`` is null or, after trimming, one of ``tokens``."""
    return drop_all_missing(
        df, dict.fromkeys(columns, lambda text: is_placeholder(text, tokens))
    )


def apply_dashboard_filters(
    df: DataFrame,
    values: Mapping[str, Sequence[Any]] | None = None,
    ranges: Mapping[str, tuple[Any, Any]] | None = None,
) -> DataFrame:
    """Apply dashboard filters, so that any report can be run on a subset of the data.

    ``values`` maps a column to its allowed values. ``ranges`` maps a column to an inclusive start
    and exclusive end, either of which may be ``None``. Nulls never match. On a stored table, all
    predicates are pushed down to the Parquet scan.
    """
    predicates = [
        F.col(column).isin(list(allowed)) for column, allowed in (values or {}).items()
    ]
    for column, (start, end) in (ranges or {}).items():
        if start is not None:
            predicates.append(F.col(column) >= start)
        if end is not None:
            predicates.append(F.col(column) < end)
    return df.filter(all_of(predicates))
