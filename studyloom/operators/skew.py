"""Salted joins for skewed join keys when the lookup table is too large to broadcast.

Spark detects skew by compressed size. Narrow rows with a repeated key compress so well that a
partition holding a third of all rows can go undetected, so this module uses row counts instead.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.operators.joins import lookup_join
from studyloom.operators.statistics import frequent_items
from studyloom.sources.scratch import is_known_small

# Salt at most this many of the most frequent keys. Spark still splits any others by size.
MAX_HOT_KEYS = 100
MIN_HOT_ROWS = 1000
_SALTS_PER_PARTITION = 4
_SAMPLE_FRACTION = 0.05


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Return the ``key`` values, including null, that would each fill over half a shuffle partition.

    Hot keys only affect partitioning, so estimating them from a sample is sufficient.
    """
    sample_df = df.sample(_SAMPLE_FRACTION, seed=0).select(key.alias("key"))
    key_col = F.col("key")
    top_keys, sample_size = sample_df.agg(
        frequent_items(key_col, MAX_HOT_KEYS), F.count("*")
    ).first()
    threshold = max(
        sample_size / get_shuffle_partitions(df) / 2, MIN_HOT_ROWS * _SAMPLE_FRACTION
    )
    return [key_value for key_value, frequency in top_keys if frequency > threshold]


def find_keys_to_salt(fact_df: DataFrame, key: Column, lookup_df: DataFrame) -> list:
    """Return the hot keys of ``fact_df``, or an empty list if Spark will broadcast ``lookup_df``."""
    return [] if is_known_small(lookup_df) else find_hot_keys(fact_df, key)


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Sequence | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Run ``lookup_join``, salting hot keys to distribute their rows across all partitions.

    Only the hot-key rows of ``lookup_df`` are replicated; with no hot keys this is a plain join.
    The salt is a hash of the ``spread_by`` columns and the input partition ID, so duplicate rows
    are distributed too and task retries produce the same salts. Unless ``hot`` is given, detecting
    hot keys requires a scan of ``fact_df``. The choice of hot keys never affects the result.
    Composite keys are identified by their hash.
    """
    return salted_lookup_joins(
        fact_df, [lookup_df], key, spread_by, how, hot, match_nulls
    )


def salted_lookup_joins(
    fact_df: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    key: str | Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Sequence | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join multiple lookup tables as in ``salted_lookup_join``.

    All joins share the same key and salt, so no side is shuffled twice.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    key_expr = F.col(key) if isinstance(key, str) else F.xxhash64(*join_keys)
    if hot is None:
        hot = (
            []
            if all(map(is_known_small, lookup_dfs))
            else find_hot_keys(fact_df, key_expr)
        )
    join = partial(lookup_join, how=how, match_nulls=match_nulls)
    if not hot:
        return reduce(partial(join, on=join_keys), lookup_dfs, fact_df)
    is_hot = key_expr.isNull() | key_expr.isin(*hot)
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(fact_df)
    row_salt = F.pmod(F.hash(*spread_by, F.spark_partition_id()), F.lit(num_salts))
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted_df = fact_df.withColumn("_salt", F.when(is_hot, row_salt).otherwise(0))
    replicated_dfs = [
        lookup_df.withColumn("_salt", F.explode(all_salts)) for lookup_df in lookup_dfs
    ]
    return reduce(
        partial(join, on=[*join_keys, "_salt"]), replicated_dfs, salted_df
    ).drop("_salt")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
