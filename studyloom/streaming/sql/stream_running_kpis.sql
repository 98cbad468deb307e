SELECT
    date_trunc('month', reporting_starts)::DATE AS report_month,
    count(*) AS report_rows,
    sum(amount_spent) AS amount_spent
FROM raw_campaigns
GROUP BY ALL
