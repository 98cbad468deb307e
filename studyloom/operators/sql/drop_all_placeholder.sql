-- uses: account_versions
SELECT raw.* EXCLUDE (update_id) FROM account_versions WHERE update_id IS NULL AND NOT dropped
