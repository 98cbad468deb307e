-- uses: titled_campaigns
WITH days AS (
    SELECT ad_account_name, campaign_name, reporting_starts::DATE AS report_day,
           sum(amount_spent) AS spend, sum(outbound_clicks)::BIGINT AS clicks
    FROM (SELECT DISTINCT * FROM titled_campaigns)
    WHERE amount_spent IS NOT NULL AND outbound_clicks IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT day.*, count(*)::INT AS baseline_days, sum(earlier.spend) AS usual_spend,
           sum(earlier.clicks)::BIGINT AS usual_clicks
    FROM days AS day
    JOIN days AS earlier USING (ad_account_name, campaign_name)
    WHERE day.report_day - earlier.report_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT
    ad_account_name,
    campaign_name,
    report_day,
    baseline_days,
    spend::DOUBLE / clicks AS day_cpc,
    usual_spend::DOUBLE / usual_clicks AS baseline_cpc
FROM compared
WHERE baseline_days >= 3 AND least(spend, clicks, usual_spend, usual_clicks) > 0
    AND spend * usual_clicks > 2 * usual_spend * clicks
