-- uses: mean_integer, mean_decimal
WITH means AS (
    SELECT
        upper(campaign_name) AS campaign,
        round(avg(outbound_clicks))::INT AS usual_clicks,
        round(avg(landing_page_views))::INT AS usual_views,
        replace(sum(cpc)::TEXT, '.', '')::HUGEINT AS units,
        count(cpc) * 100000000 AS cent,
        (sign(units) * ((abs(units) + cent // 2) // cent))::DECIMAL(20, 0) * 0.01 AS usual_cpc
    FROM raw_campaigns
    GROUP BY campaign
)
SELECT
    ad_account_name,
    campaign_name,
    reporting_starts,
    coalesce(r.outbound_clicks, usual_clicks, (SELECT outbound_clicks FROM mean_integer))
        AS outbound_clicks,
    coalesce(r.landing_page_views, usual_views, (SELECT landing_page_views FROM mean_integer))
        AS landing_page_views,
    coalesce(r.cpc, usual_cpc, (FROM mean_decimal))::DECIMAL(28, 10) AS cpc,
    (3 - list_count([r.outbound_clicks, r.landing_page_views, r.cpc]))::INT AS missing_values
FROM raw_campaigns AS r
LEFT JOIN means ON campaign = upper(campaign_name)
