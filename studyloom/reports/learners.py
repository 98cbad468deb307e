"""Learner demographics and geography reports.

Each learner in the master table has one account and one profile, so learner counts are additive
across account and profile columns. Several reports rely on this to pre-aggregate by learner.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.functions.dates import age_in_years
from studyloom.functions.text import UNKNOWN, normalize_case
from studyloom.operators.joins import with_totals
from studyloom.operators.ordering import top_rows
from studyloom.operators.statistics import most_frequent, sum_or_zero, sums
from studyloom.operators.subtotals import cube_within, drill_down, each_within

AGE_BANDS = ((0, 17), (18, 24), (25, 34), (35, 99))


def learner_kpis(master: DataFrame) -> DataFrame:
    """Return the dashboard KPIs as a single row of exact counts."""
    learner_cols = ["country", "institution"]
    opportunity_cols = ["opportunity_name", "cohort_code"]
    # Each distinct count expands its input, so pre-aggregate to these grouping sets first.
    grouping_sets = [["learner_id", *learner_cols], opportunity_cols]
    is_opportunity_grain = F.grouping("learner_id") == 1
    pre_aggregated = (
        master.groupingSets(
            grouping_sets, "learner_id", *learner_cols, *opportunity_cols
        )
        .agg(F.when(is_opportunity_grain, F.count("*")).alias("applications"))
        .groupBy(*learner_cols, *opportunity_cols)
        .agg(*sums("applications"), F.count("learner_id").alias("learners"))
    )
    return pre_aggregated.agg(
        sum_or_zero("applications").alias("applications"),
        sum_or_zero("learners").alias("learners"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("opportunity_name").alias("opportunities"),
        F.count_distinct("institution").alias("institutions"),
        F.count_distinct("cohort_code").alias("cohorts"),
    )


def learners_by_country(master: DataFrame) -> DataFrame:
    """Return learners, applications and share of all learners per country, for the map."""
    countries = with_totals(
        _aggregate_engagement(master, "country"), "learners", all_learners=[]
    )
    share = safe_divide("learners", "all_learners")
    return countries.withColumn("learner_share", share).drop("all_learners")


def underserved_regions(
    master: DataFrame, country_regions: DataFrame, count: int = 3
) -> DataFrame:
    """Return the regions with the fewest learners (including zero) as targets for expansion."""
    country = normalize_case(F.col("country")).alias("country")
    listings = country_regions.groupBy("region_name", country).agg(
        F.count("*").alias("listings")
    )
    learner_counts = master.groupBy("country").agg(
        F.count_distinct("learner_id").alias("learners")
    )
    countries = listings.join(learner_counts, "country", "left")
    regions = countries.groupBy("region_name").agg(
        F.sum("listings").alias("listed_countries"),
        F.count("learners").alias("reached_countries"),
        sum_or_zero("learners").alias("learners"),
    )
    return top_rows(regions, ["learners", "region_name"], count).select(
        "rank_no", *regions.columns
    )


def geography_drill_down(master: DataFrame) -> DataFrame:
    """Roll up learners, applications and opportunities overall and by country, state and city."""
    levels = ["country", "state", "city"]
    # Pre-aggregate learners and opportunities per location so the rollup expands fewer rows.
    grouped = each_within(master, levels, ["learner_id", "opportunity_name"])
    metrics = [
        F.count("learner_id").alias("learners"),
        sum_or_zero(F.when(F.isnotnull("learner_id"), F.col("count"))).alias(
            "applications"
        ),
        F.count_distinct("opportunity_name").alias("opportunities"),
    ]
    return drill_down(grouped.count(), levels, metrics)


def learner_filter_cube(master: DataFrame) -> DataFrame:
    """Compute exact metrics for all combinations of four filters; distinct counts are not additive.

    ``unused_mask`` sets bits 8, 4, 2 and 1 when country, gender, category and year are rolled up.
    Only the two dimensions that vary within a learner are cubed per learner. The other two are
    cubed over per-institution counts, so the master table is expanded 4 times rather than 48.
    """
    learner_dims = ["country", "gender"]
    application_dims = ["category", "apply_year"]
    df = master.withColumn("apply_year", F.year("apply_date"))
    per_learner = cube_within(
        df, ["learner_id", "institution", *learner_dims], application_dims
    ).agg(F.grouping_id().alias("low_bits"), F.count("*").alias("applications"))
    per_institution = per_learner.groupBy(
        "low_bits", "institution", *learner_dims, *application_dims
    ).agg(*sums("applications"), F.count("*").alias("learners"))
    mask = F.shiftleft(F.grouping_id(), len(application_dims)) + F.col("low_bits")
    cube = cube_within(
        per_institution, ["low_bits", *application_dims], learner_dims
    ).agg(
        mask.cast("int").alias("unused_mask"),
        *sums("applications", "learners"),
        F.count_distinct("institution").alias("institutions"),
    )
    metric_cols = ["applications", "learners", "institutions"]
    return cube.select("unused_mask", *learner_dims, *application_dims, *metric_cols)


def learner_demographics(
    master: DataFrame, on: datetime.date | None = None
) -> DataFrame:
    """Aggregate engagement by gender, degree and age band as of ``on`` (default: today)."""
    age = age_in_years(F.col("birthdate"), F.lit(on) if on else F.current_date())
    band_exprs = (
        F.when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    )
    age_band = F.coalesce(*band_exprs, F.lit(UNKNOWN)).alias("age_band")
    counts = _aggregate_engagement(master, "gender", "degree", age_band)
    return counts.withColumn(
        "applications_per_learner", safe_divide("applications", "learners")
    )


def top_institutions_by_country(master: DataFrame, count: int = 5) -> DataFrame:
    """Return each country's top institutions by learner count, excluding empty names."""
    institutions = _aggregate_engagement(
        master.filter(F.col("institution") != ""), "country", "institution"
    )
    ranked = top_rows(
        institutions, [F.desc("learners"), "institution"], count, by=["country"]
    )
    return ranked.select(
        "country", "rank_no", "institution", "learners", "applications"
    )


def learner_summary(master: DataFrame) -> DataFrame:
    """Return one engagement record per learner, for targeted outreach.

    Ties for the latest application are broken by the highest status.
    """
    learner_cols = ["learner_id", "country"]
    pre_aggregated = each_within(
        master, learner_cols, ["category", "opportunity_name"]
    ).agg(
        (F.grouping("category") == 0).alias("per_category"),
        F.count("*").alias("row_count"),
        F.min("apply_date").alias("first"),
        F.max(F.struct("apply_date", "status")).alias("latest"),
    )
    return pre_aggregated.groupBy(*learner_cols).agg(
        F.sum(F.when(F.col("per_category"), F.col("row_count"))).alias("applications"),
        F.count("opportunity_name").alias("opportunities"),
        F.min("first").alias("first_apply_date"),
        F.max("latest")["apply_date"].alias("last_apply_date"),
        F.max("latest")["status"].alias("latest_status"),
        most_frequent(F.col("category")).alias("top_category"),
    )


def _aggregate_engagement(master: DataFrame, *by: Column | str) -> DataFrame:
    learner_count = F.count_distinct("learner_id").alias("learners")
    return master.groupBy(*by).agg(learner_count, F.count("*").alias("applications"))
