-- uses: titled_campaigns, title_case, mean_integer, mean_decimal
WITH usual_name AS (
    SELECT first(campaign_name ORDER BY n DESC, raw_value)
    FROM (SELECT raw_value, campaign_name, count(raw_value) AS n FROM title_case GROUP BY ALL)
),
filled AS (
    SELECT * REPLACE (
        ifnull(campaign_name, (FROM usual_name)) AS campaign_name,
        ifnull(outbound_clicks, (SELECT outbound_clicks FROM mean_integer)) AS outbound_clicks,
        ifnull(landing_page_views, (SELECT landing_page_views FROM mean_integer))
            AS landing_page_views,
        ifnull(cpc, (FROM mean_decimal))::DECIMAL(28, 10) AS cpc
    )
    FROM titled_campaigns
)
SELECT DISTINCT * FROM filled WHERE ifnull(length(campaign_name), 0) <= 150
