-- uses: account_versions
SELECT raw.user_id, birthdate
FROM account_versions
WHERE update_id IS NULL
    AND 'birthdate' NOT IN list_transform(failures, lambda failure: failure.field)
