"""K-means segmentation of learners by the opportunity categories they apply to.

Each segment is seeded with the learners who prefer one of the largest categories. MLlib's k-means
only supports random initialization, so segment IDs and quality could change from run to run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import top_rows
from studyloom.operators.skew import salted_lookup_join
from studyloom.operators.statistics import value_counts
from studyloom.sources.scratch import materialize

# Stop when an iteration reduces the sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 0.01


def learner_segments(master: DataFrame, num_segments: int = 6) -> DataFrame:
    """Assign each learner a ``segment`` and the ``distance`` to that segment's centroid.

    A learner's feature vector, ``mix``, holds the share of their applications in each category.
    Vectors stay sparse, and identical ones are clustered once, weighted by their learner count.
    """
    learners = materialize(_compute_category_shares(master))
    vector_counts = materialize(value_counts(learners, ["mix"]))
    assignments = _initialize_segments(vector_counts, num_segments)
    while True:
        scored = materialize(_with_centroid_distances(assignments, num_segments))
        cost, new_cost = scored.agg(
            _weighted_sum(_assigned_squared_distance()),
            _weighted_sum(F.array_min("squares")),
        ).first()
        if not cost or new_cost >= cost * (1 - CONVERGENCE_TOLERANCE):
            break
        nearest_segment = F.array_position("squares", F.array_min("squares")) - 1
        assignments = scored.select(
            "mix", "row_count", nearest_segment.cast("int").alias("segment")
        )
    final_assignments = scored.select(
        "mix", "segment", F.sqrt(_assigned_squared_distance()).alias("distance")
    )
    return salted_lookup_join(
        learners, final_assignments, ["mix"], spread_by=["learner_id"]
    ).drop("mix")


def _compute_category_shares(master: DataFrame) -> DataFrame:
    counts = F.sort_array(F.collect_list(F.struct("category", "row_count")))
    learners = value_counts(master, ["learner_id", "category"]).groupBy("learner_id")
    learners = learners.agg(
        F.sum("row_count").alias("applications"), counts.alias("mix")
    )

    def to_share(entry: Column) -> Column:
        share = entry["row_count"] / F.col("applications")
        return F.struct(entry["category"].alias("category"), share.alias("share"))

    return learners.withColumn("mix", F.transform("mix", to_share))


def _initialize_segments(vector_counts: DataFrame, num_segments: int) -> DataFrame:
    """Assign each vector to its highest-share seed category, or to the last segment if none."""
    shares = vector_counts.select("*", F.inline("mix"))
    category_sizes = shares.groupBy("category").agg(
        _weighted_sum(F.col("share")).alias("size")
    )
    seeds = top_rows(category_sizes, [F.desc("size"), "category"], num_segments).select(
        "category", "rank_no"
    )
    rank_key = F.when(F.isnotnull("rank_no"), F.struct("share", "rank_no"))
    segment = F.coalesce(F.max(rank_key)["rank_no"], F.lit(num_segments)) - 1
    seeded_shares = lookup_join(shares, seeds, ["category"], "left")
    return seeded_shares.groupBy("mix", "row_count").agg(segment.alias("segment"))


def _with_centroid_distances(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Add ``squares``: a vector's squared distance to each centroid, null for an empty segment.

    Computed as the centroid's squared norm plus a correction for the vector's few non-zero entries.
    """
    segment_ids = range(num_segments)
    share, means = F.col("share"), F.col("means")
    shares = assignments.select("*", F.inline("mix"))
    segment_sizes = assignments.agg(
        _weighted_sums_by_segment(F.lit(1), segment_ids)
    ).scalar()
    centroids = (
        shares.groupBy("category")
        .agg(_weighted_sums_by_segment(share, segment_ids).alias("sums"))
        .withColumn("sizes", segment_sizes)
        .select("category", F.zip_with("sums", "sizes", F.try_divide).alias("means"))
    )
    squared_norms = centroids.agg(
        F.array(*(F.sum(means[segment_id] ** 2) for segment_id in segment_ids))
    ).scalar()
    corrections = F.array(
        *(F.sum(share * (share - 2 * means[segment_id])) for segment_id in segment_ids)
    )
    squared_distances = F.zip_with(
        "lengths",
        "corrections",
        lambda squared_norm, correction: F.abs(squared_norm + correction),
    )
    return (
        lookup_join(shares, centroids, ["category"])
        .groupBy(*assignments.columns)
        .agg(corrections.alias("corrections"))
        .withColumn("lengths", squared_norms)
        .select(*assignments.columns, squared_distances.alias("squares"))
    )


def _assigned_squared_distance() -> Column:
    return F.get("squares", F.col("segment"))


def _weighted_sum(value: Column) -> Column:
    """Sum ``value`` over vectors, weighted by each vector's learner count."""
    return F.sum(value * F.col("row_count"))


def _weighted_sums_by_segment(value: Column, segment_ids: Sequence[int]) -> Column:
    return F.array(
        *(
            _weighted_sum(F.when(F.col("segment") == segment_id, value))
            for segment_id in segment_ids
        )
    )
