-- uses: flagged_applications
SELECT
    learner_id AS opportunity_id,
    if(date_filled, NULL, date_trunc('month', apply_date)::DATE) AS apply_month,
    count(*) AS applications,
    count(*) FILTER (cohort_filled) AS missing_cohort,
    count(*) FILTER (status_filled) AS missing_status
FROM flagged_applications
GROUP BY ALL
