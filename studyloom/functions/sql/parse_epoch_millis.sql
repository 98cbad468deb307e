-- uses: examined_cohorts
SELECT raw_value, start_date
FROM (SELECT start_date AS raw_value FROM raw_cohorts)
LEFT JOIN (SELECT DISTINCT raw.start_date AS raw_value, start_date FROM examined_cohorts)
    USING (raw_value)
