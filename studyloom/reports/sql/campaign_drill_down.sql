-- uses: clean_campaigns
SELECT
    (3 - bit_count(grouping(ad_account_name, campaign_name, report_month)))::INT AS depth,
    ad_account_name,
    campaign_name,
    report_month,
    count(*) AS report_rows,
    sum(amount_spent) AS amount_spent,
    sum(outbound_clicks)::BIGINT AS outbound_clicks,
    sum(landing_page_views)::BIGINT AS landing_page_views
FROM (SELECT *, date_trunc('month', reporting_starts)::DATE AS report_month FROM clean_campaigns)
GROUP BY ROLLUP (ad_account_name, campaign_name, report_month)
