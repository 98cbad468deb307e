-- uses: account_versions
SELECT raw.user_id, gender, city, state FROM account_versions WHERE update_id IS NULL
