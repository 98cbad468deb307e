-- uses: latest_timestamp
SELECT raw.enrollment_id, ifnull(stated_date, (FROM latest_timestamp)) AS apply_date, date_filled
FROM examined_applications
WHERE NOT bad_date
