-- uses: mean_integer, mean_decimal
SELECT
    campaign_name,
    ifnull(outbound_clicks, (SELECT outbound_clicks FROM mean_integer)) AS outbound_clicks,
    ifnull(landing_page_views, (SELECT landing_page_views FROM mean_integer)) AS landing_page_views,
    ifnull(cpc, (FROM mean_decimal))::DECIMAL(28, 10) AS cpc
FROM raw_campaigns
