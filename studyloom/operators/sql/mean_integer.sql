SELECT
    round(avg(outbound_clicks))::INT AS outbound_clicks,
    round(avg(landing_page_views))::INT AS landing_page_views
FROM raw_campaigns
