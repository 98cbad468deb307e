SELECT
    count(*) - count(campaign_name) AS campaign_name_nulls,
    count(*) - count(outbound_clicks) AS outbound_clicks_nulls,
    count(*) - count(landing_page_views) AS landing_page_views_nulls,
    count(*) - count(cpc) AS cpc_nulls
FROM raw_campaigns
