-- uses: account_versions
SELECT raw.user_id, zip
FROM account_versions
WHERE update_id IS NULL AND 'zip' NOT IN list_transform(failures, lambda failure: failure.field)
