-- uses: clean_applications
SELECT
    enrollment_id,
    learner_id AS opportunity_id,
    count(*) AS row_count,
    count(DISTINCT application) AS distinct_rows,
    count(DISTINCT assigned_cohort) AS cohorts,
    min(apply_date) AS first_apply_date,
    max(apply_date) AS last_apply_date
FROM clean_applications AS application
WHERE enrollment_id <> '' AND learner_id <> ''
GROUP BY ALL
HAVING row_count > 1
