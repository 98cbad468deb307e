"""Primary key validation, deduplication and latest-record selection.

These operators use aggregates rather than windows, so map-side partial aggregation reduces a hot
key to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.predicates import all_of
from studyloom.operators.filters import keep_not_null
from studyloom.operators.statistics import value_counts
from studyloom.sources.scratch import materialize


class PrimaryKeyError(ValueError):
    """Raised when a primary key contains null or duplicate values."""


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the null or duplicate keys, with their ``row_count``."""
    key_not_null = all_of(F.col(column).isNotNull() for column in key)
    return value_counts(df, key).filter(~key_not_null | (F.col("row_count") > 1))


def require_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``PrimaryKeyError`` unless ``key`` is unique and non-null.

    A single bigint key is checked with bitmaps of 64 consecutive values, so sequential ids shuffle
    only a few bits per row.
    """
    if [data_type for _, data_type in df.select(*key).dtypes] == ["bigint"]:
        key_value = F.col(*key)
        bitmask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (key_value % 64).cast("int")
        )
        duplicate_count = (F.count("*") - F.bit_count(F.bit_or(bitmask))).alias(
            "surplus"
        )
        violations = (
            df.groupBy(F.shiftright(key_value, 6))
            .agg(duplicate_count)
            .filter("NOT surplus <=> 0")
        )
    else:
        violations = check_primary_key(df, key)
    if not violations.isEmpty():
        raise PrimaryKeyError(f"{', '.join(key)} has null or repeated values")


def summarize_keys(df: DataFrame, key: str) -> DataFrame:
    """Summarize the rows of each non-null key.

    Returns the ``row_count``, a representative ``row``, and whether all rows are equal (``agree``).
    """
    row = F.struct(*(column for column in df.columns if column != key))
    return (
        keep_not_null(df, key)
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.min(row).alias("row"),
            (F.min(row) == F.max(row)).alias("agree"),
        )
    )


def drop_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Make ``key`` a primary key by deduplicating rows and dropping null or conflicting keys.

    Rows are compared by hash, so columns unused downstream can be pruned before the shuffle.
    """
    value_columns = [column for column in df.columns if column != key]
    hashes_match = all_of(
        F.min(field) == F.max(field) for field in ("_digest.high", "_digest.low")
    )
    return (
        keep_not_null(df, key)
        .withColumn("_digest", row_hash(value_columns))
        .groupBy(key)
        .agg(
            hashes_match.alias("_agree"),
            *(F.first(column).alias(column) for column in value_columns),
        )
        .filter("_agree")
        .select(*df.columns)
    )


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return duplicated rows, or combinations of ``columns``, with their ``duplicate_count``."""
    counts = value_counts(df, columns or df.columns).filter(F.col("row_count") > 1)
    return counts.withColumnRenamed("row_count", "duplicate_count")


def keep_latest_per_key(
    df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordered by ``version_columns``; nulls rank lowest.

    The remaining columns break ties, so the result is deterministic. Also works on streams.
    """
    value_columns = [
        column for column in df.columns if column not in {*key, *version_columns}
    ]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*version_columns, *value_columns)).alias("_latest")
    )
    return latest.select(*key, "_latest.*").select(*df.columns)


def select_rows_to_upsert(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the latest ``source`` row for each key that is absent from or older in ``target``.

    ``target`` must have at most one row per key. Stale and redelivered rows are ignored. The latest
    rows are materialized first so that, if they are few, Spark can broadcast them and scan
    ``target`` without shuffling it.
    """
    latest = materialize(keep_latest_per_key(source, key, version_columns))
    matched = target.join(latest, list(key), "left_semi")
    target_versions = matched.select(*key, F.struct(*version_columns).alias("_stored"))
    should_upsert = F.col("_stored").isNull() | (
        F.struct(*version_columns) > F.col("_stored")
    )
    return (
        latest.join(target_versions, list(key), "left")
        .filter(should_upsert)
        .select(*source.columns)
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 128-bit row fingerprint as a struct of two differently seeded 64-bit hashes."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*columns, *(F.isnull(column) for column in columns)]
    return F.struct(
        *(
            F.xxhash64(F.lit(field), *hash_inputs).alias(field)
            for field in ("high", "low")
        )
    )
