-- uses: master_rows
SELECT
    category,
    month::DATE AS active_month,
    count(DISTINCT learner_id) AS learners,
    count(DISTINCT cohort_code) AS cohorts
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))
        AS month
    FROM master_rows
    WHERE start_date <= end_date
)
GROUP BY ALL
