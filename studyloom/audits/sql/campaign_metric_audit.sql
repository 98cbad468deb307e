SELECT
    ad_account_name,
    count(*) AS row_count,
    count(*) FILTER (landing_page_views > outbound_clicks) AS views_over_clicks,
    count(*) FILTER (amount_spent < 0) AS negative_spend,
    count(*) FILTER (amount_spent > 0 AND results = 0) AS spend_without_results,
    count(*) FILTER (100 * abs(cost_per_result * results - amount_spent) > abs(amount_spent))
        AS cost_mismatches
FROM raw_campaigns
GROUP BY ALL
