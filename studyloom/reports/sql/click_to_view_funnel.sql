-- uses: clean_campaigns
SELECT
    *,
    outbound_clicks - landing_page_views AS lost_clicks,
    landing_page_views / nullif(outbound_clicks, 0) AS view_rate,
    lost_clicks / nullif(outbound_clicks, 0) AS drop_off_rate
FROM (
    SELECT
        grouping(campaign_name) = 1 AS is_total,
        campaign_name,
        sum(outbound_clicks)::BIGINT AS outbound_clicks,
        sum(landing_page_views)::BIGINT AS landing_page_views
    FROM clean_campaigns
    GROUP BY ROLLUP (campaign_name)
)
