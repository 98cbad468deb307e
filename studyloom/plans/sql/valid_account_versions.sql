-- uses: clean_accounts
SELECT * FROM clean_accounts
UNION ALL BY NAME
SELECT * EXCLUDE (raw, dropped, failures)
FROM account_versions
WHERE update_id IS NOT NULL AND user_id IS NOT NULL AND NOT dropped AND len(failures) = 0
