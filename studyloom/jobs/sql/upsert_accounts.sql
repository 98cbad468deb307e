-- uses: valid_account_versions
SELECT *
FROM valid_account_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY user_last_modified_date DESC NULLS LAST, update_id DESC NULLS LAST
)
