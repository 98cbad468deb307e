"""Pairwise item co-occurrence counts: the number of members shared by two catalogue items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.sources.scratch import materialize

# Baskets are processed in chunks, each pairing this many items with all subsequent items.
CHUNK_SIZE = 16


def collect_baskets(
    memberships: DataFrame, member_col: str, item_col: str
) -> DataFrame:
    """Collect each member's distinct items into a sorted ``items`` array and materialize the result.

    Basket size is bounded by the catalogue size, regardless of the member's row count.
    """
    items = F.sort_array(F.collect_set(item_col)).alias("items")
    return materialize(memberships.groupBy(member_col).agg(items))


def count_members(baskets: DataFrame, output_col: str) -> DataFrame:
    """Count the baskets containing each ``item`` and return the count as ``output_col``."""
    items = baskets.select(F.explode("items").alias("item"))
    return items.groupBy("item").agg(F.count("*").alias(output_col))


def count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each pair ``item_a < item_b`` as ``shared``.

    Identical baskets are aggregated and processed once, and the same shuffle distributes the chunks
    of a large basket across tasks. Pairs are partially aggregated map-side, so no task shuffles
    more rows than the final result contains.
    """
    size = F.size("items")
    chunk_starts = F.explode(F.sequence(F.lit(1), size - 1, F.lit(CHUNK_SIZE))).alias(
        "start"
    )
    chunks = (
        baskets.filter(size > 1)
        .select("items", chunk_starts)
        .groupBy(F.slice("items", F.col("start"), size).alias("items"))
        .agg(F.count("*").alias("members"))
    )
    item_a = F.posexplode(F.slice("items", 1, CHUNK_SIZE)).alias("index", "item_a")
    item_b = F.explode(F.slice("items", F.col("index") + 2, size)).alias("item_b")
    return (
        chunks.select("items", "members", item_a)
        .select("item_a", item_b, "members")
        .groupBy("item_a", "item_b")
        .agg(F.sum("members").alias("shared"))
    )
