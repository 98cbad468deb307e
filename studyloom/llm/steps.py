"""Helpers for multi-step operators: checkpointing and skew-resistant lookup joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators.skew import MAX_HOT_KEYS, MIN_HOT_ROWS, salted_lookup_join
from studyloom.sources.scratch import is_known_small, scratch_folder, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and let Spark clean up its shuffle files."""
    return _write(df, scratch_folder(df.sparkSession))


def checkpoint_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``build_df``, checkpoint its result and delete its intermediate checkpoints."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return _write(build_df(), folder)


def salted_join_totals(
    df: DataFrame,
    totals: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its per-key ``totals``, salting the hot keys.

    ``totals`` is a checkpoint with one row per key, whose ``n_rows`` column is the key's row count.
    """
    hot_totals = totals.filter(F.col("n_rows") > MIN_HOT_ROWS).orderBy(F.desc("n_rows"))
    hot_keys = [row[key] for row in hot_totals.select(key).take(MAX_HOT_KEYS)]
    return salted_lookup_join(df, totals, key, spread_by, how, hot_keys)


def split_by_id(df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``ids_df`` on ``doc_id`` and rows that cannot.

    The ids are packed into bitmaps of 64 consecutive values. If the bitmaps are small enough to
    broadcast, the second DataFrame holds all unmatched rows, so their text can skip the join's
    shuffle. Otherwise it is empty. ``ids_df`` must be a checkpoint.
    """
    bucket = F.shiftright("doc_id", 6)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("doc_id") % 64).cast("int")
    )
    bitmaps = ids_df.groupBy(bucket.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    bitmaps = checkpoint(bitmaps)
    if not is_known_small(bitmaps):
        return df, df.limit(0)
    joined = df.join(F.broadcast(bitmaps), bucket == F.col("_word"), "left")
    is_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) != 0
    return tuple(
        joined.filter(condition).select(*df.columns)
        for condition in (is_match, ~is_match)
    )


def exclude_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids_df``, which must be a checkpoint."""
    candidates, unmatched = split_by_id(df, ids_df)
    return df.join(ids_df, "doc_id", "left_anti") if candidates is df else unmatched


def _write(df: DataFrame, folder: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/rows"
    cleanup_was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if cleanup_was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if cleanup_was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)
    return spark.read.schema(df.schema).parquet(path)
