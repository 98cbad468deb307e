-- uses: account_versions
SELECT *
FROM (
    SELECT DISTINCT * EXCLUDE (raw, update_id, dropped, failures)
    FROM account_versions
    WHERE update_id IS NULL AND NOT dropped AND len(failures) = 0
)
QUALIFY count(user_id) OVER (PARTITION BY user_id) = 1
