"""Cohort size, utilization and activity reports.

The master table repeats a cohort's size on each of its applications. Metrics "by application" sum
or average the repeated values, as the dashboard does; metrics "by cohort" count each cohort once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.functions.dates import to_month_index, from_month_index
from studyloom.functions.predicates import has_text
from studyloom.operators.filters import keep_not_null
from studyloom.operators.intervals import count_active
from studyloom.operators.projection import unpivot_columns
from studyloom.operators.statistics import sum_or_zero, value_counts


def average_cohort_size(master: DataFrame) -> DataFrame:
    """Return the mean non-null cohort size at application and cohort grain as a single row."""
    cohorts = value_counts(keep_not_null(master, "size"), ["cohort_code", "size"])
    weighted_size = F.sum(F.col("size") * F.col("row_count").cast("decimal(20,0)"))
    return cohorts.agg(
        sum_or_zero("row_count").alias("applications"),
        F.count("*").alias("cohorts"),
        safe_divide(weighted_size, F.sum("row_count")).alias("avg_size_by_application"),
        F.avg("size").alias("avg_size_by_cohort"),
    )


def cohort_trend(master: DataFrame) -> DataFrame:
    """Return cohort count and size per start year, and the change from the prior year with data."""
    start_year = F.year("start_date").alias("start_year")
    cohorts = value_counts(
        keep_not_null(master, "start_date"), [start_year, "cohort_code", "size"]
    )
    yearly_totals = cohorts.groupBy("start_year").agg(
        F.count("*").alias("cohorts"),
        F.sum("row_count").alias("applications"),
        sum_or_zero(F.col("size") * F.col("row_count")).alias("size_by_application"),
        sum_or_zero("size").alias("size_by_cohort"),
    )
    # The unpartitioned window is safe because there is only one row per year.
    window = Window.orderBy("start_year")
    sizes = {grain: F.col(f"size_by_{grain}") for grain in ("application", "cohort")}
    return yearly_totals.withColumns(
        {
            f"change_by_{grain}": size - F.lag(size).over(window)
            for grain, size in sizes.items()
        }
    )


def peak_year_decline(master: DataFrame) -> DataFrame:
    """Compute the decline in size by application from the earliest peak year to the latest year."""
    size = F.col("size_by_application")
    year = F.col("start_year")
    summary = cohort_trend(master).agg(
        F.max_by(year, F.struct(size, -year)).alias("peak_year"),
        F.max(size).alias("peak_size"),
        F.max(year).alias("latest_year"),
        F.max_by(size, year).alias("latest_size"),
    )
    decline = F.col("peak_size") - F.col("latest_size")
    return summary.withColumns(
        {"decline": decline, "decline_share": safe_divide(decline, "peak_size")}
    )


def cohort_utilization(applications: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute the ratio of distinct applicants to size for each cohort.

    Applications with an imputed cohort are counted separately and excluded from the ratio.
    """
    imputed = F.col("cohort_filled")
    learner_id = F.col("enrollment_id")
    counts = applications.groupBy(F.col("assigned_cohort").alias("cohort_code")).agg(
        F.count_if(~imputed).alias("stated_applications"),
        F.count_if(imputed).alias("filled_applications"),
        F.count_distinct(F.when(~imputed & has_text(learner_id), learner_id)).alias(
            "stated_learners"
        ),
    )
    return (
        cohorts.select("cohort_code", "size")
        .join(counts, "cohort_code", "left")
        .fillna(0, ["stated_applications", "filled_applications", "stated_learners"])
        .withColumn(
            "utilization",
            F.when(F.col("size") > 0, safe_divide("stated_learners", "size")),
        )
    )


def active_learners_by_month(master: DataFrame) -> DataFrame:
    """Count distinct active learners and cohorts per category and month."""
    intervals = master.filter(F.col("start_date") <= F.col("end_date")).withColumns(
        {"first": to_month_index("start_date"), "last": to_month_index("end_date")}
    )
    id_cols = {"learners": F.col("learner_id"), "cohorts": F.col("cohort_code")}
    unpivoted = unpivot_columns(intervals, id_cols, keep=["category", "first", "last"])
    active_counts = count_active(unpivoted, "raw_value", by=["category", "column_name"])
    month = from_month_index(F.col("period")).alias("active_month")
    metrics = (
        F.sum(F.when(F.col("column_name") == name, F.col("active"))).alias(name)
        for name in id_cols
    )
    return active_counts.groupBy("category", month).agg(*metrics)
