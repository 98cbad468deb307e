-- uses: clean_campaigns
SELECT
    *,
    amount_spent::DOUBLE / nullif(outbound_clicks, 0) AS cost_per_click,
    amount_spent::DOUBLE / nullif(results, 0) AS cost_per_result,
    results / nullif(amount_spent, 0)::DOUBLE AS results_per_spend
FROM (
    SELECT
        campaign_name,
        result_type,
        sum(amount_spent) AS amount_spent,
        sum(outbound_clicks)::BIGINT AS outbound_clicks,
        sum(results)::BIGINT AS results
    FROM clean_campaigns
    GROUP BY ALL
)
