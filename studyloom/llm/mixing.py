"""Mixing sources to target weights, with built-in functions only.

Documents get a hash-random key and are range-sorted by it within their source. A distributed prefix
sum of their sizes then shows where the source's budget runs out, to the word. A budget beyond the
size of the source takes it whole that many times first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.llm.corpus import count_words, truncate_words, deduplicate_by_id
from studyloom.llm.steps import checkpoint, salted_join_totals
from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import global_row_number, running_total


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal out ``cycle`` again and again to the sources, by code point and with null last."""
    ranked = global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    place = ((F.col("row_no") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, cycle)))[place].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many words of each document a mix of ``share`` times the corpus takes.

    ``weights`` has a ``weight`` for each ``source``; null is a source like any other, and one
    without a positive weight gives nothing. No source gives more than ``max_epochs`` times its
    size, and the others make up for that by weight.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, which counts repeats
    and adds up to each source's rounded target. A null or empty text has size 0. Null and repeated
    ids are settled by ``one_row_per_id``. The seed changes the result; the partitioning does not.
    """
    size = count_words(F.col("text")).alias("size")
    sizes = checkpoint(
        deduplicate_by_id(docs, "source").select("doc_id", _source_key(), size)
    )
    targets = checkpoint(_compute_source_budgets(sizes, weights, share, max_epochs))
    keyed = sizes.withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
    queued = running_total(keyed, "size", ["key", "doc_id"], by=["source_key"])

    budget = F.round("target").cast("long")
    epoch = F.greatest("source_size", F.lit(1))
    left_in_last_epoch = F.greatest(budget % epoch - F.col("total_before"), F.lit(0))
    whole_epochs = F.call_function("div", budget, epoch)
    taken = whole_epochs * F.col("size") + F.least(left_in_last_epoch, "size")
    return salted_join_totals(queued, targets, "source_key", ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """The mix itself: ``doc_id``, ``text`` and ``columns``, once for each epoch that takes them.

    The one document of a source at which its budget runs out is cut after the last word that fits.
    """
    rows = deduplicate_by_id(docs, *columns)
    wanted = plan.filter(F.col("taken") > 0)
    portions = F.sequence(F.col("taken"), F.lit(1), -F.col("size"))
    cuts = F.transform(portions, lambda left: F.when(left < F.col("size"), left))
    copies = rows.join(wanted.select("doc_id", F.explode(cuts).alias("_cut")), "doc_id")
    text, cut = F.col("text"), F.col("_cut")
    portion = F.when(cut.isNull(), text).otherwise(truncate_words(text, cut))
    return copies.withColumn("text", portion).select(*rows.columns)


def _source_key() -> Column:
    """A join key that is never null, and tells the null source from the empty one."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(
        "source_key"
    )


def _compute_source_budgets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    totals = sizes.groupBy("source_key").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    stated = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = checkpoint(lookup_join(totals, stated, ["source_key"], "left"))
    weight = F.greatest("weight", F.lit(0.0))
    ceiling = F.col("source_size") * max_epochs

    # Raise the words per unit of weight until no further source reaches its ceiling.
    level = 0.0
    while True:
        full = ceiling <= weight * level
        unassigned = F.sum("source_size") * share - F.sum(
            F.when(full, ceiling).otherwise(0)
        )
        raised = sources.select(
            F.try_divide(unassigned, F.sum(F.when(~full, weight)))
        ).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn(
                "target", F.least(ceiling.cast("double"), weight * level)
            )
        level = raised
