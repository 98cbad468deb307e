"""Fuzzy matching of strings that differ by one character insertion, deletion or substitution.

Two such strings are identical outside any substring that covers the edit. Each string is therefore
split into a few blocks, and the text around each block is hashed into a *context*. Only blocks that
share a context with another string are split again, until they are one character wide. Strings that
still share a context are all within edit distance 1. This finds every match without pairwise
comparisons and is linear in string length, whereas generating all deletions would be quadratic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.joins import lookup_join
from studyloom.operators.projection import union_all
from studyloom.sources.scratch import materialize

# Two differently seeded hashes form a 128-bit context, which makes collisions negligible.
CONTEXT_COLUMNS = ("context_high", "context_low")

_NUM_BLOCKS = 8


def group_within_one_edit(
    df: DataFrame, key_column: str, text_column: str
) -> DataFrame:
    """Group distinct strings so that two share a group if and only if their edit distance is 1.

    Returns each member's ``key_column`` with the ``CONTEXT_COLUMNS`` that identify its group.
    """
    length = F.length(text_column)
    # Emit each string at two widths to match both equal-length strings and those one longer.
    substrings = df.select(
        key_column,
        F.col(text_column).alias("stretch"),
        F.explode(F.array(length, length + 1)).alias("width"),
    ).withColumns({name: F.xxhash64(F.lit(name), "width") for name in CONTEXT_COLUMNS})
    substrings = substrings.filter(F.col("width") > 0)
    groups = []
    while True:
        candidate_blocks = materialize(
            _filter_candidate_blocks(_cut(substrings, key_column))
        )
        groups.append(
            candidate_blocks.filter(F.col("width") == 1).select(
                key_column, *CONTEXT_COLUMNS
            )
        )
        substrings = candidate_blocks.filter(F.col("width") > 1)
        if substrings.isEmpty():
            return union_all(groups)


def _cut(substrings: DataFrame, key_column: str) -> DataFrame:
    """Split each substring into blocks; if shorter than ``width``, assume a deletion in each."""
    substring = F.col("stretch")
    width = F.col("width")
    start = F.col("start")
    step = F.ceil(width / _NUM_BLOCKS).cast("int")
    block_width = F.least(step, width - start)
    suffix_length = width - start - block_width
    surrounding_text = F.concat(
        F.left(substring, start), F.right(substring, suffix_length)
    )
    return substrings.withColumn(
        "start", F.explode(F.sequence(F.lit(0), width - 1, step))
    ).select(
        key_column,
        F.substr(
            substring, start + 1, F.length(substring) - start - suffix_length
        ).alias("stretch"),
        block_width.alias("width"),
        *(
            F.xxhash64(name, start, surrounding_text).alias(name)
            for name in CONTEXT_COLUMNS
        ),
    )


def _filter_candidate_blocks(blocks: DataFrame) -> DataFrame:
    """Keep blocks that can still match: a context needs 2+ blocks, at least one of full width."""
    is_full_width = F.length("stretch") == F.col("width")
    is_candidate = (F.count("*") > 1) & F.bool_or(is_full_width)
    contexts = (
        blocks.groupBy(*CONTEXT_COLUMNS)
        .agg(is_candidate.alias("promising"))
        .filter("promising")
    )
    return lookup_join(blocks, contexts, CONTEXT_COLUMNS, "left_semi")
