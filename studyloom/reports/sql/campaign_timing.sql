-- uses: clean_campaigns, clean_accounts, flagged_applications, clean_cohorts
WITH happenings (kind, happened, spend, clicks) AS (
    SELECT 'report', reporting_starts, amount_spent, outbound_clicks FROM clean_campaigns
    UNION ALL
    SELECT 'signup', user_create_date, 0, 0 FROM clean_accounts
    UNION ALL
    SELECT 'application', apply_date, 0, 0 FROM flagged_applications WHERE NOT date_filled
    UNION ALL
    SELECT 'start', start_date, 0, 0 FROM clean_cohorts
)
SELECT
    date_trunc('week', happened)::DATE AS week_start,
    ifnull(sum(spend), 0) AS amount_spent,
    ifnull(sum(clicks), 0)::BIGINT AS outbound_clicks,
    count(*) FILTER (kind = 'signup') AS signups,
    count(*) FILTER (kind = 'application') AS applications,
    count(*) FILTER (kind = 'start') AS cohort_starts,
    amount_spent::DOUBLE / nullif(signups, 0) AS spend_per_signup
FROM happenings
WHERE happened IS NOT NULL
GROUP BY week_start
