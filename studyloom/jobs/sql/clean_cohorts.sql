-- uses: examined_cohorts
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (raw, failures) FROM examined_cohorts WHERE len(failures) = 0)
QUALIFY count(cohort_code) OVER (PARTITION BY cohort_code) = 1
