"""Opportunity demand reports: application status, timing, co-occurrence and transitions."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.functions.dates import (
    MICROS_PER_DAY,
    epoch_micros,
    to_month_index,
    from_month_index,
    week_start,
)
from studyloom.operators.filters import keep_not_null
from studyloom.operators.joins import attach_statistics, lookup_join, with_totals
from studyloom.operators.ordering import with_previous_value
from studyloom.operators.overlap import (
    collect_baskets,
    count_members,
    count_cooccurrences,
)
from studyloom.operators.statistics import MEDIAN, exact_quantiles, row_count
from studyloom.plans.applications import (
    join_opportunity_category,
    drop_missing_learners,
    drop_imputed_dates,
)

QUARTILES = {
    "first_quartile": Fraction(1, 4),
    "median_date": MEDIAN,
    "third_quartile": Fraction(3, 4),
}


def opportunity_status_mix(master: DataFrame) -> DataFrame:
    """Compute the distribution of application statuses for each opportunity and its category."""
    status_counts = master.groupBy("category", "opportunity_name", "status").agg(
        F.count("*").alias("applications"),
        F.count_distinct("learner_id").alias("learners"),
    )
    totals = with_totals(
        status_counts,
        "applications",
        in_opportunity=["category", "opportunity_name"],
        with_status=["category", "status"],
        in_category=["category"],
    )
    return totals.select(
        *status_counts.columns,
        safe_divide("applications", "in_opportunity").alias("opportunity_share"),
        safe_divide("with_status", "in_category").alias("category_share"),
    )


def monthly_application_trend(
    applications: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Count applications per category and month, with a running total and year-over-year growth.

    Missing months between a category's first and last are zero-filled. Each window partition has
    one row per month.
    """
    df = join_opportunity_category(drop_imputed_dates(applications), opportunities)
    monthly_counts = df.groupBy(
        "category", to_month_index("apply_date").alias("month")
    ).count()
    window = Window.partitionBy("category").orderBy("month")
    gap_end = F.coalesce(F.lead("month").over(window) - 1, "month")
    exploded_months = F.posexplode(F.sequence("month", "until")).alias(
        "months_idle", "month"
    )
    zero_filled = (
        monthly_counts.withColumn("until", gap_end)
        .select("category", "count", exploded_months)
        .withColumn(
            "applications",
            F.when(F.col("months_idle") == 0, F.col("count")).otherwise(0),
        )
    )
    prior_year_count = F.lag("applications", 12).over(window)
    return zero_filled.select(
        "category",
        from_month_index(F.col("month")).alias("apply_month"),
        "applications",
        F.sum("applications").over(window).alias("running_applications"),
        prior_year_count.alias("year_before"),
        safe_divide(F.col("applications") - prior_year_count, prior_year_count).alias(
            "growth"
        ),
    )


def median_apply_date_by_opportunity(applications: DataFrame) -> DataFrame:
    """Compute exact ``apply_date`` quartiles per opportunity, and overall under a null ID."""
    group_key = F.explode(F.array("learner_id", F.lit(None))).alias("opportunity_id")
    df = keep_not_null(drop_imputed_dates(applications), "learner_id").select(
        group_key, "apply_date"
    )
    week = week_start("apply_date")
    quartiles = exact_quantiles(
        df, "apply_date", QUARTILES, ["opportunity_id"], bucket=week
    )
    return quartiles.withColumnRenamed("value_count", "applications")


def opportunity_pairs(applications: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Compute the shared learner count and lift for each pair of opportunities.

    A lift above 1 means the pair co-occurs more often than expected by chance.
    """
    df = join_opportunity_category(drop_missing_learners(applications), opportunities)
    baskets = collect_baskets(df, "enrollment_id", "opportunity_id")
    pairs = count_cooccurrences(baskets)
    for side in "ab":
        pairs = lookup_join(
            pairs, count_members(baskets, f"learners_{side}"), {f"item_{side}": "item"}
        )
    total_learners = row_count(baskets, "all_learners")
    observed = F.col("shared").cast("double") * F.col("all_learners")
    expected = F.col("learners_a").cast("double") * F.col("learners_b")
    return attach_statistics(pairs, total_learners).select(
        F.col("item_a").alias("opportunity_a"),
        F.col("item_b").alias("opportunity_b"),
        F.col("shared").alias("shared_learners"),
        "learners_a",
        "learners_b",
        safe_divide(observed, expected).alias("lift"),
    )


def opportunity_transitions(
    applications: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Count learner transitions from one opportunity to the next, with the mean gap in days."""
    df = join_opportunity_category(
        drop_missing_learners(drop_imputed_dates(applications)), opportunities
    )
    event_cols = ["micros", "opportunity_id"]
    events = df.withColumn("micros", epoch_micros("apply_date")).select(
        "enrollment_id", *event_cols
    )
    events = with_previous_value(
        events,
        F.struct(*event_cols),
        "previous",
        order=event_cols,
        by=["enrollment_id"],
    )
    # Duplicate applications are adjacent in sort order, so this filter also removes them.
    transitions = events.filter(F.col("previous") != F.struct(*event_cols))
    gap_micros = (F.col("micros") - F.col("previous.micros")).cast("decimal(20,0)")
    transition_counts = transitions.groupBy(
        F.col("previous.opportunity_id").alias("from_opportunity"),
        F.col("opportunity_id").alias("to_opportunity"),
    ).agg(F.count("*").alias("transitions"), F.sum(gap_micros).alias("gaps"))
    return with_totals(
        transition_counts, "transitions", departures=["from_opportunity"]
    ).select(
        "from_opportunity",
        "to_opportunity",
        "transitions",
        safe_divide("transitions", "departures").alias("share"),
        (safe_divide("gaps", "transitions") / MICROS_PER_DAY).alias("mean_gap_days"),
    )
