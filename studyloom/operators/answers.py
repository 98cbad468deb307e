"""Configurable cleaning of free-text answers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.predicates import count_true
from studyloom.functions.text import normalize_case, null_if_token, squeeze_whitespace
from studyloom.operators.cleaning import TableCleaner, ColumnRule, TableRules
from studyloom.operators.imputation import Constant, Statistic
from studyloom.operators.projection import with_columns_evaluated_once


def clean_answers(
    df: DataFrame,
    fills: Mapping[str, Constant | Statistic | None],
    placeholders: Sequence[str],
    drop_without: Sequence[str] = (),
) -> DataFrame:
    """Normalize answers, null out placeholders, drop unanswered rows and impute missing values.

    Args:
        df: The raw rows. Duplicates are kept, and non-answer columns are unchanged.
        fills: The imputation strategy for each answer column. Statistics use the normalized answers
            of all rows, so case and whitespace variants count as the same value.
        placeholders: The upper-case tokens that mean "no answer".
        drop_without: A row in which all of these columns are missing is dropped.

    Returns:
        The cleaned rows, with each row's pre-imputation missing count in ``missing_values``.
    """
    normalized_columns = {
        name: normalize_case(squeeze_whitespace(F.col(name))) for name in fills
    }
    answers = with_columns_evaluated_once(df, normalized_columns).withColumns(
        {name: null_if_token(F.col(name), placeholders) for name in fills}
    )
    answered = (
        answers.dropna(how="all", subset=list(drop_without))
        if drop_without
        else answers
    )
    missing_count = count_true(F.isnull(name) for name in fills).alias("missing_values")
    rules = TableRules([ColumnRule(name, fill=fill) for name, fill in fills.items()])
    return TableCleaner(
        answered.select(*df.columns, missing_count), rules, rules.fill_values(answers)
    ).loaded()
