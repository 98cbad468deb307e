-- uses: flagged_applications, clean_cohorts
SELECT
    cohort_code,
    size,
    count(*) FILTER (NOT cohort_filled) AS stated_applications,
    count(*) FILTER (cohort_filled) AS filled_applications,
    count(DISTINCT nullif(enrollment_id, '')) FILTER (NOT cohort_filled) AS stated_learners,
    stated_learners / if(size > 0, size, NULL) AS utilization
FROM clean_cohorts
LEFT JOIN flagged_applications ON assigned_cohort = cohort_code
GROUP BY cohort_code, size
