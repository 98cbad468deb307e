"""Ad campaign spend and performance reports.

Rates are ratios of sums, never averages of row-level rates. A sum with no non-null inputs is null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import exceeds_rate, safe_divide, rounded_quotient
from studyloom.functions.dates import truncate_to_month
from studyloom.functions.predicates import all_of
from studyloom.operators.cleaning import TableCleaner
from studyloom.operators.filters import keep_not_null
from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import top_rows
from studyloom.operators.statistics import MEDIAN, rank_values, sums, value_at_quantile
from studyloom.operators.subtotals import count_rows, drill_down
from studyloom.plans.campaign_rules import CAMPAIGNS
from studyloom.sources.scratch import materialize

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3


def headline_totals() -> list[Column]:
    """Return the campaign KPI aggregate expressions shared by batch and streaming queries."""
    metrics = sums("amount_spent", "outbound_clicks", "landing_page_views", "results")
    return [F.count("*").alias("report_rows"), *metrics]


def campaign_kpis(campaigns: DataFrame) -> DataFrame:
    """Return total spend, clicks, landing page views and results as a single row."""
    return campaigns.agg(*headline_totals())


def top_campaigns(
    campaigns: DataFrame, metric: str = "outbound_clicks", count: int = 10
) -> DataFrame:
    """Return the top ``count`` campaigns by total ``metric`` across ad accounts."""
    metric_cols = dict.fromkeys(
        ["outbound_clicks", "landing_page_views", "amount_spent", metric]
    )
    totals = campaigns.groupBy("campaign_name").agg(*sums(*metric_cols))
    sort_cols = [F.desc_nulls_last(metric), F.asc_nulls_last("campaign_name")]
    return top_rows(totals, sort_cols, count).select("rank_no", *totals.columns)


def click_to_view_funnel(campaigns: DataFrame, by: str = "campaign_name") -> DataFrame:
    """Compute the drop-off from click to landing page view, per value of ``by`` and overall."""
    totals = drill_down(campaigns, [by], sums("outbound_clicks", "landing_page_views"))
    clicks = F.col("outbound_clicks")
    views = F.col("landing_page_views")
    return totals.select(
        (F.col("depth") == 0).alias("is_total"),
        by,
        clicks,
        views,
        (clicks - views).alias("lost_clicks"),
        safe_divide(views, clicks).alias("view_rate"),
        safe_divide(clicks - views, clicks).alias("drop_off_rate"),
    )


def campaign_cost_efficiency(campaigns: DataFrame) -> DataFrame:
    """Compute cost per click, cost per result and results per spend by campaign and result type."""
    metrics = sums("amount_spent", "outbound_clicks", "results")
    rates = {
        "cost_per_click": safe_divide("amount_spent", "outbound_clicks"),
        "cost_per_result": safe_divide("amount_spent", "results"),
        "results_per_spend": safe_divide("results", "amount_spent"),
    }
    return (
        campaigns.groupBy("campaign_name", "result_type")
        .agg(*metrics)
        .withColumns(rates)
    )


def campaign_drill_down(campaigns: DataFrame) -> DataFrame:
    """Roll up spend, clicks and views by ad account, campaign and month, with a grand total."""
    df = campaigns.withColumn("report_month", truncate_to_month("reporting_starts"))
    metrics = sums("amount_spent", "outbound_clicks", "landing_page_views")
    levels = ["ad_account_name", "campaign_name", "report_month"]
    return drill_down(df, levels, [count_rows().alias("report_rows"), *metrics])


def campaign_benchmark(campaigns: DataFrame) -> DataFrame:
    """Rank campaigns by cost per result within each result type.

    Costs are rounded to six decimal places, and ties share a rank. A campaign is cost-effective if
    its cost is below the lower median for its result type.
    """
    spend = F.col("amount_spent")
    results = F.col("results")
    cost = (
        rounded_quotient(spend, results, 6)
        .cast("decimal(38,6)")
        .alias("cost_per_result")
    )
    totals = campaign_cost_efficiency(keep_not_null(campaigns, "result_type"))
    eligible = totals.filter((spend > 0) & (results > 0))
    costs = materialize(eligible.select("result_type", "campaign_name", cost))
    ranks = rank_values(costs, "cost_per_result", by=["result_type"])
    median = value_at_quantile("cost_per_result", MEDIAN).alias("median_cost")
    ranked = lookup_join(costs, ranks, ["result_type", "cost_per_result"])
    return lookup_join(
        ranked, ranks.groupBy("result_type").agg(median), ["result_type"]
    ).select(
        *costs.columns,
        F.col("group_total").alias("peers"),
        (F.col("total_before") + 1).alias("rank_no"),
        "median_cost",
        (F.col("cost_per_result") < F.col("median_cost")).alias("cost_effective"),
    )


def campaign_cost_spikes(raw_campaigns: DataFrame, factor: int = 2) -> DataFrame:
    """Find days when a campaign's cost per click exceeded ``factor`` times its previous week's.

    Rows are cleaned without imputation, since an imputed click count could cause a false spike.
    The window runs over one row per campaign and day.
    """
    key_cols = ["ad_account_name", "campaign_name"]
    cleaned = TableCleaner(raw_campaigns, CAMPAIGNS, fills={}).loaded()
    daily_totals = (
        keep_not_null(
            cleaned, *key_cols, "reporting_starts", "amount_spent", "outbound_clicks"
        )
        .groupBy(*key_cols, F.to_date("reporting_starts").alias("report_day"))
        .agg(
            F.sum("amount_spent").alias("spend"),
            F.sum("outbound_clicks").alias("clicks"),
        )
    )
    window = Window.partitionBy(*key_cols).orderBy(F.unix_date("report_day"))
    baseline_window = window.rangeBetween(-BASELINE_DAYS, -1)
    with_baseline = daily_totals.withColumns(
        {
            "baseline_days": F.count("*").over(baseline_window).cast("int"),
            "usual_spend": F.sum("spend").over(baseline_window),
            "usual_clicks": F.sum("clicks").over(baseline_window),
        }
    )
    metrics = [
        F.col(name) for name in ("spend", "clicks", "usual_spend", "usual_clicks")
    ]
    spend, clicks, baseline_spend, baseline_clicks = metrics
    spikes = with_baseline.filter(
        (F.col("baseline_days") >= MIN_BASELINE_DAYS)
        & all_of(metric > 0 for metric in metrics)
        & exceeds_rate(spend, clicks * factor, baseline_spend, baseline_clicks)
    )
    return spikes.select(
        *key_cols,
        "report_day",
        "baseline_days",
        safe_divide(spend, clicks).alias("day_cpc"),
        safe_divide(baseline_spend, baseline_clicks).alias("baseline_cpc"),
    )
