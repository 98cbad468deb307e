-- uses: master_rows
SELECT
    *,
    applications / sum(applications) OVER (PARTITION BY category, opportunity_name)
        AS opportunity_share,
    sum(applications) OVER (PARTITION BY category, status)
        / sum(applications) OVER (PARTITION BY category) AS category_share
FROM (
    SELECT category, opportunity_name, status, count(*) AS applications,
           count(DISTINCT learner_id) AS learners
    FROM master_rows
    GROUP BY ALL
)
