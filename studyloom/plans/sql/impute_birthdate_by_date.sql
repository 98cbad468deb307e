-- uses: lower_median
SELECT
    trim(user_id, ' ') AS user_id,
    ifnull(parsed.birthdate, (FROM lower_median)) AS birthdate,
    parsed.birthdate IS NULL AS was_filled
FROM raw_accounts AS raw
LEFT JOIN (SELECT DISTINCT * FROM parse_guarded_date) AS parsed ON raw_value = raw.birthdate
