"""Distinct active member counts per period, without exploding to a row per member and period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_active(
    intervals: DataFrame, member_column: str, by: Sequence[str]
) -> DataFrame:
    """Count distinct members per group and ``period`` as ``active``, omitting zero counts.

    ``intervals`` holds the inclusive ranges of calendar period indices, ``first`` to ``last``, in
    which a member is active. Each interval is trimmed to remove overlap with the member's earlier
    intervals and converted to a start and an end event, so its cost is independent of its length.
    Each window partition holds at most one row per period.
    """
    deduplicated = intervals.groupBy(*by, member_column, "first").agg(
        F.max("last").alias("last")
    )
    preceding_window = (
        Window.partitionBy(*by, member_column)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = deduplicated.withColumn(
        "first", F.greatest("first", F.max("last").over(preceding_window) + 1)
    )
    start_event = F.struct(F.col("first").alias("period"), F.lit(1).alias("change"))
    end_event = F.struct((F.col("last") + 1).alias("period"), F.lit(-1).alias("change"))
    changes = (
        trimmed.filter(F.col("first") <= F.col("last"))
        .select(*by, F.inline(F.array(start_event, end_event)))
        .groupBy(*by, "period")
        .agg(F.sum("change").alias("change"))
    )
    period_window = Window.partitionBy(*by).orderBy("period")
    active_counts = changes.withColumns(
        {
            "active": F.sum("change").over(period_window),
            "until": F.lead("period").over(period_window) - 1,
        }
    )
    periods = F.explode(F.sequence("period", "until")).alias("period")
    return active_counts.filter(F.col("active") > 0).select(*by, periods, "active")
