"""Frequencies, modes, means and quantiles, all pre-aggregated before any shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import rounded_quotient
from studyloom.functions.predicates import all_of
from studyloom.operators.filters import keep_not_null
from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import running_total, top_rows
from studyloom.operators.projection import unpivot_columns
from studyloom.sources.scratch import materialize

MEDIAN = Fraction(1, 2)

# With this many counters, the sketch's frequency error is below 0.025% of the total row count.
_MAX_ITEMS_TRACKED = 10_000


def row_count(df: DataFrame, output_col: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(output_col))


def value_counts(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Count the rows per combination of values as ``row_count``; nulls are grouped together."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def top_by_frequency(df: DataFrame, column: str, count: int = 1) -> DataFrame:
    """Return a column's most frequent non-null values, breaking ties by smallest value."""
    counts = value_counts(keep_not_null(df, column), [column])
    return top_rows(counts, [F.desc("row_count"), column], count)


def most_frequent(value: Column, count_col: str = "row_count") -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by smallest value."""
    sort_key = F.struct((-F.col(count_col)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def frequent_items(value: Column, count: int) -> Column:
    """Estimate the ``count`` most frequent items as ``(item, count)`` pairs, using fixed memory."""
    return F.call_function(
        "approx_top_k", value, F.lit(count), F.lit(_MAX_ITEMS_TRACKED)
    )


def compute_modes(
    df: DataFrame, ballots: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the modes of the same-typed expressions in ``ballots`` in one scan, ignoring nulls.

    Counting is distributed by a shuffle, whereas Spark's ``mode`` holds every distinct value in one
    task. Without ``by``, returns exactly one row, with null for expressions with no non-null values.
    """
    counts = value_counts(
        unpivot_columns(df, ballots, keep=by), [*by, "column_name", "raw_value"]
    )
    modes = (
        most_frequent(F.when(F.col("column_name") == name, F.col("raw_value"))).alias(
            name
        )
        for name in ballots
    )
    return counts.groupBy(*by).agg(*modes)


def rounded_mean(value: Column, scale: int = 0) -> Column:
    """Compute the mean of the non-null values, rounded half away from zero."""
    return rounded_quotient(F.sum(value), F.count(value), scale)


def rank_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and non-null value, with the value's rank range.

    The range covers the ``row_count`` ranks after ``total_before``, out of ``group_total``.
    """
    counts = value_counts(keep_not_null(df, column), [*by, column])
    return running_total(counts, "row_count", [column], by)


def value_at_quantile(column: str, fraction: Fraction) -> Column:
    """Aggregate ``rank_values`` rows to the value at rank ``ceil(n * fraction)``."""
    return F.min(F.when(_contains_quantile_rank(fraction), F.col(column)))


def exact_quantiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, Fraction],
    by: Sequence[str] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Compute non-interpolated quantiles of any orderable type, plus each group's ``value_count``.

    For high-cardinality columns, pass a ``bucket`` expression that increases monotonically with the
    value, such as the date of a timestamp. Only buckets containing a quantile are then sorted.
    """
    if bucket is None:
        ranked = rank_values(df, column, by)
    else:
        ranked = _rank_near_quantiles(df, column, fractions.values(), by, bucket)
    quantiles = (
        value_at_quantile(column, fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return ranked.groupBy(*by).agg(
        sum_or_zero("row_count").alias("value_count"), *quantiles
    )


def lower_median(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the median of the non-null values, using the lower middle value for even counts."""
    return exact_quantiles(df, column, {column: MEDIAN}, by).drop("value_count")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def _contains_quantile_rank(fraction: Fraction) -> Column:
    """Check whether a row's rank range contains ``ceil(n * fraction)``, for ``fraction > 0``."""
    lower = F.col("total_before")
    scaled_rank = F.col("group_total") * fraction.numerator
    upper = lower + F.col("row_count")
    return (lower * fraction.denominator < scaled_rank) & (
        scaled_rank <= upper * fraction.denominator
    )


def _rank_near_quantiles(
    df: DataFrame,
    column: str,
    fractions: Iterable[Fraction],
    by: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Rank as in ``rank_values``, collapsing each bucket without a quantile to its minimum value."""
    values = keep_not_null(df, column).withColumn("_bucket", bucket)
    bucket_keys = [*by, "_bucket"]
    buckets = values.groupBy(*bucket_keys).agg(
        F.min(column).alias(column), F.count("*").alias("row_count")
    )
    buckets = materialize(running_total(buckets, "row_count", [column], by))
    can_collapse = all_of(~_contains_quantile_rank(fraction) for fraction in fractions)
    candidates = lookup_join(
        values,
        buckets.filter(~can_collapse),
        bucket_keys,
        "left_semi",
        match_nulls=True,
    )
    counts = value_counts(candidates, [*by, column])
    counts = counts.unionByName(buckets.filter(can_collapse).select(*counts.columns))
    return running_total(counts, "row_count", [column], by)
