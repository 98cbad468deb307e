-- uses: clean_campaigns
SELECT
    count(*) AS report_rows,
    sum(amount_spent) AS amount_spent,
    sum(outbound_clicks)::BIGINT AS outbound_clicks,
    sum(landing_page_views)::BIGINT AS landing_page_views,
    sum(results)::BIGINT AS results
FROM clean_campaigns
