-- uses: flagged_applications
SELECT * EXCLUDE (cohort_filled, date_filled, status_filled) FROM flagged_applications
