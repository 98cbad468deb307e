-- uses: examined_applications, usual_cohort, latest_timestamp, mode_numeric
SELECT
    enrollment_id,
    learner_id,
    if(cohort_filled, (FROM usual_cohort), stated_cohort) AS assigned_cohort,
    if(date_filled, (FROM latest_timestamp), stated_date) AS apply_date,
    if(status_filled, (FROM mode_numeric), stated_status) AS status,
    cohort_filled,
    date_filled,
    status_filled
FROM examined_applications
WHERE NOT (dropped OR bad_date OR bad_status)
