-- uses: clean_applications
SELECT
    row_number() OVER (
        ORDER BY apply_date NULLS FIRST, enrollment_id NULLS FIRST, learner_id NULLS FIRST,
                 assigned_cohort NULLS FIRST, status NULLS FIRST
    ) AS row_no,
    *,
    (SELECT count(*) FROM clean_applications) AS total_rows
FROM clean_applications
