-- uses: master_rows
SELECT
    *,
    size_by_application - lag(size_by_application) OVER years AS change_by_application,
    size_by_cohort - lag(size_by_cohort) OVER years AS change_by_cohort
FROM (
    SELECT
        year(start_date)::INT AS start_year,
        count(DISTINCT cohort_code) AS cohorts,
        count(*) AS applications,
        ifnull(sum(size), 0)::BIGINT AS size_by_application,
        ifnull(sum(size) FILTER (repeat_no = 1), 0)::BIGINT AS size_by_cohort
    FROM (SELECT *, row_number() OVER (PARTITION BY cohort_code) AS repeat_no FROM master_rows)
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
WINDOW years AS (ORDER BY start_year)
