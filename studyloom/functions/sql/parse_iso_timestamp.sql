-- uses: account_versions
SELECT raw.user_create_date AS raw_value, user_create_date
FROM account_versions
WHERE update_id IS NULL
