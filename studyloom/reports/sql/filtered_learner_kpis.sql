-- uses: master_rows
SELECT
    count(*) AS applications,
    count(DISTINCT learner_id) AS learners,
    count(DISTINCT country) AS countries,
    count(DISTINCT opportunity_name) AS opportunities,
    count(DISTINCT institution) AS institutions,
    count(DISTINCT cohort_code) AS cohorts
FROM master_rows
WHERE category IN ('COURSE', 'INTERNSHIP') AND gender = 'FEMALE' AND year(apply_date) = 2024
