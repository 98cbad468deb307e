-- uses: master_rows
SELECT
    (3 - bit_count(grouping(category, opportunity_name, cohort_code)))::INT AS depth,
    category,
    opportunity_name,
    cohort_code,
    count(*) AS applications,
    count(DISTINCT learner_id) AS learners
FROM master_rows
GROUP BY ROLLUP (category, opportunity_name, cohort_code)
