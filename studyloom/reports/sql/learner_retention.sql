-- uses: flagged_applications
WITH visits AS (
    SELECT
        enrollment_id,
        date_trunc('month', apply_date)::DATE AS month,
        min(month) OVER (PARTITION BY enrollment_id) AS first_month
    FROM flagged_applications
    WHERE enrollment_id <> '' AND NOT date_filled
)
SELECT
    *,
    learners / first(learners) OVER (PARTITION BY first_month ORDER BY months_later) AS retention
FROM (
    SELECT first_month, date_diff('month', first_month, month)::INT AS months_later,
           count(DISTINCT enrollment_id) AS learners
    FROM visits
    GROUP BY ALL
)
