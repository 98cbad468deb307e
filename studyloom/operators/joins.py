"""Skew-tolerant joins that enrich rows with lookup values and aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.operators.projection import with_columns_evaluated_once
from studyloom.sources.scratch import materialize


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``facts``, which may be skewed, to a lookup table with few rows per key.

    ``on`` lists the join keys, or maps the keys of ``facts`` to those of ``table``; only the former
    are returned. No join hint is used: Spark broadcasts ``table`` if it is small, and otherwise
    splits skewed partitions across tasks. That AQE skew join optimization requires both sides to
    come directly from a shuffle, so the lookup keys are projected behind an optimizer barrier to
    stop Spark from reusing the partitioning of an upstream aggregate or join.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    lookup_keys = {
        f"_lookup_{left_key}": F.col(right_key)
        for left_key, right_key in join_keys.items()
    }
    lookup_df = with_columns_evaluated_once(table, lookup_keys).drop(
        *join_keys.values()
    )
    condition = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if match_nulls
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in zip(join_keys, lookup_keys, strict=True)
    ]
    return facts.join(lookup_df, condition, how).drop(*lookup_keys)


def attach_statistics(df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using one scalar subquery.

    If ``statistics`` is empty, the new columns are null and all rows are preserved.
    """
    subquery = statistics.select(F.struct(*statistics.columns)).scalar()
    return df.withColumn("_statistics", subquery).select(*df.columns, "_statistics.*")


def collect_as_literals(statistics: DataFrame) -> dict[str, Column]:
    """Collect a single-row DataFrame as literals that can be reused across query plans.

    Values are collected as strings to avoid Python's time zone conversion and date range limits.
    """
    row = statistics.select(
        *(F.col(name).cast("string") for name in statistics.columns)
    ).first()
    return {
        field.name: F.lit(row[field.name]).cast(field.dataType)
        for field in statistics.schema
    }


def with_total_count(df: DataFrame, name: str = "total_rows") -> DataFrame:
    """Add the table's row count to every row, without a single-partition window."""
    return attach_statistics(df, df.agg(F.count("*").alias(name)))


def with_totals(df: DataFrame, column: str, **groups: Sequence[str]) -> DataFrame:
    """Add sums of ``column``; each keyword maps an output column name to its grouping columns.

    Intended for computing shares of a total: ``df`` is computed once, and no group has to fit in
    a single task.
    """
    result = materialized = materialize(df)
    for name, by in groups.items():
        totals = materialized.groupBy(*by).agg(F.sum(column).alias(name))
        if by:
            result = lookup_join(result, totals, by, match_nulls=True)
        else:
            result = attach_statistics(result, totals)
    return result
