"""Item-based recommendations: "learners who applied to this also applied to that"."""

import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.operators.joins import attach_statistics, lookup_join
from studyloom.operators.ordering import global_row_number, running_total, top_rows
from studyloom.operators.overlap import (
    collect_baskets,
    count_members,
    count_cooccurrences,
)
from studyloom.operators.projection import union_all
from studyloom.operators.skew import (
    find_keys_to_salt,
    salted_lookup_join,
    get_shuffle_partitions,
)
from studyloom.operators.statistics import row_count
from studyloom.plans.applications import (
    join_opportunity_category,
    drop_missing_learners,
    drop_imputed_dates,
)
from studyloom.sources.scratch import materialize

# Audience id of the global popularity ranking. Item indices start at 1, so it cannot collide.
_GLOBAL_AUDIENCE = 0
# Upper bounds of the basket size buckets. Each bucket is scored against a fixed ranking depth.
_BASKET_SIZE_THRESHOLDS = (16, 256)
# Multiplier applied to the ranking search depth after each iteration.
_DEPTH_GROWTH_FACTOR = 16


def recommend_opportunities(
    applications: DataFrame,
    opportunities: DataFrame,
    cutoff: datetime.date,
    count: int = 5,
) -> DataFrame:
    """Recommend ``count`` new opportunities to each learner who applied before ``cutoff``.

    An opportunity's score is its highest application rate across the learner's audiences: the
    applicants to each of the learner's own opportunities, and all learners. Only the top ``count``
    unseen items of each audience's ranking are therefore needed as candidates. Identical baskets
    are scored once, and opportunity ids are encoded as order-preserving integer indices.
    """
    valid_applications = join_opportunity_category(
        drop_missing_learners(drop_imputed_dates(applications)), opportunities
    )
    history = valid_applications.filter(F.col("apply_date") < cutoff)
    item_index = _index_items(opportunities)
    indexed = salted_lookup_join(
        history, item_index, "opportunity_id", spread_by=["enrollment_id"]
    )
    learners = collect_baskets(indexed, "enrollment_id", "item")
    learners = learners.withColumn("basket", F.unhex(F.md5(F.to_json("items"))))
    baskets = materialize(learners.select("basket", "items").distinct())

    candidates = _generate_candidates(baskets, _build_rankings(learners), count)
    top_items = materialize(
        union_all(_select_top_items(bucket, count) for bucket in candidates)
    )
    recommendations = salted_lookup_join(
        learners.drop("items"), top_items, ["basket"], spread_by=["enrollment_id"]
    )
    recommendations = salted_lookup_join(
        recommendations, item_index, "item", spread_by=["enrollment_id"]
    )
    return recommendations.select("enrollment_id", "rank_no", "opportunity_id", "score")


def join_rankings(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join requests to ``rankings`` on audience, distributing each basket's rows across tasks."""
    repartitioned = requests.repartition(
        get_shuffle_partitions(requests), "basket", "audience"
    )
    hot_keys = find_keys_to_salt(requests, F.col("audience"), rankings)
    return salted_lookup_join(
        repartitioned, rankings, "audience", ["basket"], hot=hot_keys
    )


def _index_items(opportunities: DataFrame) -> DataFrame:
    ids = opportunities.select("opportunity_id").distinct()
    indexed = global_row_number(ids, ["opportunity_id"], "item")
    return indexed.withColumn("item", F.col("item").cast("int"))


def _generate_candidates(
    baskets: DataFrame, rankings: DataFrame, count: int
) -> list[DataFrame]:
    """Return scored candidates covering each basket's top items, one DataFrame per size bucket.

    Large baskets are exploded into rows to avoid copying a large item array into every request.
    """
    basket_size, candidates = F.size("items"), []
    for lower_bound, upper_bound in pairwise((0, *_BASKET_SIZE_THRESHOLDS)):
        top_ranked = _collect_top_ranked(rankings, upper_bound + count)
        small_baskets = baskets.filter(
            basket_size.between(lower_bound + 1, upper_bound)
        )
        candidates.append(_small_basket_candidates(small_baskets, top_ranked, count))
    large_baskets = baskets.filter(basket_size > _BASKET_SIZE_THRESHOLDS[-1])
    large_baskets = large_baskets.select("basket", F.explode("items").alias("item"))
    if not large_baskets.isEmpty():
        candidates.append(
            _large_basket_candidates(materialize(large_baskets), rankings, count)
        )
    return candidates


def _collect_top_ranked(rankings: DataFrame, depth: int) -> DataFrame:
    """Collect each audience's top ``depth`` items into ``ranked`` and ``scores`` arrays."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("place", "item", "score"))
    ).alias("head")
    top_ranked = (
        rankings.filter(F.col("place") <= depth).groupBy("audience").agg(sorted_entries)
    )
    columns = [F.col("head.item").alias("ranked"), F.col("head.score").alias("scores")]
    return materialize(top_ranked.select("audience", *columns))


def _small_basket_candidates(
    baskets: DataFrame, top_ranked: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` unseen items for each basket and each of its audiences.

    A basket excludes at most as many entries as it has items, so a single pass is enough. When
    ``top_ranked`` is broadcast, selecting a basket's top items needs no further shuffle.
    """
    audience = F.explode(F.array_append("items", _GLOBAL_AUDIENCE)).alias("audience")
    repartitioned = baskets.repartition(get_shuffle_partitions(baskets), "basket")
    hot_keys = find_keys_to_salt(
        baskets.select(audience), F.col("audience"), top_ranked
    )
    joined = salted_lookup_join(
        repartitioned.select("*", audience),
        top_ranked,
        "audience",
        ["basket"],
        hot=hot_keys,
    )
    unseen_items = F.array_except(
        F.slice("ranked", 1, F.size("items") + count), "items"
    )
    candidates = joined.withColumn("item", F.explode(F.slice(unseen_items, 1, count)))
    score = F.element_at(
        "scores", F.array_position("ranked", F.col("item")).cast("int")
    )
    return candidates.select("basket", "item", score.alias("score"))


def _select_top_items(candidates: DataFrame, count: int) -> DataFrame:
    scores = candidates.groupBy("basket", "item").agg(F.max("score").alias("score"))
    return top_rows(scores, _ranking_order(), count, by=["basket"])


def _large_basket_candidates(
    basket_items: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return at least the top ``count`` unseen items for each basket and each of its audiences.

    Most requests are satisfied by the first few entries. Only the rest are searched deeper.
    """
    audience = F.explode(F.array("item", F.lit(_GLOBAL_AUDIENCE))).alias("audience")
    requests = basket_items.select(
        "basket", audience, F.lit(count).alias("wanted")
    ).distinct()
    candidates = []
    previous_depth = 0
    depth = 2 * count
    max_rank = rankings.agg(F.max("place")).first()[0] or 0
    while True:
        entries = rankings.filter(F.col("place").between(previous_depth + 1, depth))
        unseen_items = join_rankings(requests, entries).join(
            basket_items, ["basket", "item"], "left_anti"
        )
        candidates.append(
            materialize(unseen_items.select("basket", "audience", "item", "score"))
        )
        if depth >= max_rank:
            return union_all(candidates)
        candidate_counts = candidates[-1].groupBy("basket", "audience").count()
        progress = requests.join(candidate_counts, ["basket", "audience"], "left")
        remaining = (F.col("wanted") - F.coalesce("count", F.lit(0))).alias("wanted")
        requests = materialize(
            progress.select("basket", "audience", remaining).filter("wanted > 0")
        )
        previous_depth = depth
        depth = depth * _DEPTH_GROWTH_FACTOR


def _build_rankings(baskets: DataFrame) -> DataFrame:
    """Compute the rank (``place``) and ``score`` of each ``item`` within each ``audience``."""
    pair_directions = [
        F.struct(F.col(source).alias("audience"), F.col(target).alias("item"))
        for source, target in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    pairs = count_cooccurrences(baskets).select(
        F.inline(F.array(*pair_directions)), "shared"
    )
    global_counts = attach_statistics(
        count_members(baskets, "shared"), row_count(baskets, "learners")
    )
    audience_counts = union_all(
        [
            lookup_join(
                pairs, count_members(baskets, "learners"), {"audience": "item"}
            ),
            global_counts.withColumn("audience", F.lit(_GLOBAL_AUDIENCE)),
        ]
    )
    score = safe_divide("shared", "learners").alias("score")
    # An item that the entire audience has applied to cannot be recommended to any of them.
    eligible = audience_counts.filter(F.col("shared") < F.col("learners"))
    scored = materialize(
        eligible.select("audience", "item", score, F.lit(1).alias("entries"))
    )
    ranked = running_total(scored, "entries", _ranking_order(), by=["audience"])
    rank = (F.col("total_before") + 1).alias("place")
    return materialize(ranked.select("audience", "item", "score", rank))


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.desc("item")]
