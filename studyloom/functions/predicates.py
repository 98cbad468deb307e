"""Predicates for detecting missing values in source data.

A missing value can be null, blank or the literal string NULL, and each column recognises its own
subset. Every predicate returns true or false, never null, so it can be negated safely.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether the value is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def is_null_text(text: Column) -> Column:
    """Check whether the value is null or the literal string NULL, ignoring case and padding."""
    return text.isNull() | (F.upper(F.trim(text)) == "NULL")


def is_placeholder(text: Column, tokens: Sequence[str]) -> Column:
    """Check whether the trimmed value is null or one of ``tokens`` (case-sensitive)."""
    return text.isNull() | F.trim(text).isin(*tokens)


def has_text(text: Column) -> Column:
    """Check whether the value is neither null nor empty; spaces count as text."""
    return F.coalesce(text != "", F.lit(False))


def matches(text: Column, pattern: str) -> Column:
    """Check for a full match of ``pattern``; unlike ``$``, this allows no trailing newline."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def all_of(tests: Iterable[Column]) -> Column:
    """Combine the predicates in ``tests`` with AND; true if there are none."""
    return reduce(operator.and_, list(tests) or [F.lit(True)])


def count_true(tests: Iterable[Column]) -> Column:
    """Count the predicates in ``tests`` that are true."""
    return sum((predicate.cast("int") for predicate in tests), F.lit(0))
