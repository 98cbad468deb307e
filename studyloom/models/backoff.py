"""Backoff estimation: predict from the most specific group that has enough training rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.joins import attach_statistics
from studyloom.operators.skew import find_keys_to_salt, salted_lookup_join

Estimator = Callable[[Sequence[str]], DataFrame]

MIN_SUPPORT = 30


def with_backoff_estimate(
    df: DataFrame, levels: Sequence[Sequence[str]], estimator: Estimator
) -> DataFrame:
    """Add each row's ``estimate`` from the first of ``levels`` where its group has enough support.

    ``estimator`` takes grouping columns and returns one row per group, with an ``estimate`` and
    its ``support``. Rows with unseen or null features fall back to the global estimate.
    """
    result, estimate_columns = df, []
    for index, level in enumerate(levels):
        estimate_column = f"_estimate_{index}"
        supported_groups = estimator(level).filter(F.col("support") >= MIN_SUPPORT)
        estimates = supported_groups.select(
            *level, F.col("estimate").alias(estimate_column)
        )
        hot_keys = find_keys_to_salt(df, F.xxhash64(*level), estimates)
        result = salted_lookup_join(
            result, estimates, level, df.columns, "left", hot_keys
        )
        estimate_columns.append(estimate_column)
    result = attach_statistics(result, estimator([]).select("estimate"))
    return result.select(
        *df.columns, F.coalesce(*estimate_columns, "estimate").alias("estimate")
    )
