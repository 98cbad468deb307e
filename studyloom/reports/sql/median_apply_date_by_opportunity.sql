-- uses: flagged_applications
SELECT
    opportunity_id,
    n AS applications,
    times[(n + 3) // 4] AS first_quartile,
    times[(n + 1) // 2] AS median_date,
    times[(3 * n + 3) // 4] AS third_quartile
FROM (
    SELECT learner_id AS opportunity_id, count(*) AS n, list_sort(list(apply_date)) AS times
    FROM flagged_applications
    WHERE learner_id IS NOT NULL AND NOT date_filled
    GROUP BY ROLLUP (learner_id)
)
WHERE n > 0
