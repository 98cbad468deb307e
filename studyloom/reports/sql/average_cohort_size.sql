-- uses: master_rows
SELECT
    count(*) AS applications,
    count(DISTINCT cohort_code) AS cohorts,
    avg(size) AS avg_size_by_application,
    (SELECT avg(size) FROM (SELECT DISTINCT cohort_code, size FROM master_rows))
        AS avg_size_by_cohort
FROM master_rows
WHERE size IS NOT NULL
