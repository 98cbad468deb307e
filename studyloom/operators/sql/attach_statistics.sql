SELECT
    campaign_name,
    outbound_clicks,
    avg(outbound_clicks) OVER () AS mean_clicks,
    max(outbound_clicks) OVER () AS most_clicks
FROM raw_campaigns
