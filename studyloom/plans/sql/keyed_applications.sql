-- uses: clean_applications
SELECT
    a.enrollment_id AS learner_id,
    a.learner_id AS opportunity_id,
    a.assigned_cohort AS cohort_code,
    apply_date,
    status
FROM clean_applications AS a
