-- uses: master_rows
WITH counts (table_name, input_rows, kept_rows, loaded_rows) AS (
    VALUES
    ('accounts', (SELECT count(*) FROM raw_accounts),
        (SELECT count(*) FROM account_versions WHERE update_id IS NULL AND NOT dropped),
        (SELECT count(*) FROM clean_accounts)),
    ('profiles', (SELECT count(*) FROM raw_profiles), (SELECT count(*) FROM raw_profiles),
        (SELECT count(*) FROM clean_profiles)),
    ('applications', (SELECT count(*) FROM raw_applications),
        (SELECT count(*) FROM examined_applications WHERE NOT dropped),
        (SELECT count(*) FROM clean_applications)),
    ('cohorts', (SELECT count(*) FROM raw_cohorts), (SELECT count(*) FROM examined_cohorts),
        (SELECT count(*) FROM clean_cohorts)),
    ('opportunities', (SELECT count(*) FROM raw_opportunities),
        (SELECT count(*) FROM require_fields), (SELECT count(*) FROM clean_opportunities)),
    ('master', (SELECT count(*) FROM clean_applications), (SELECT count(*) FROM master_rows),
        (SELECT count(*) FROM master_rows))
)
SELECT
    table_name,
    input_rows,
    input_rows - kept_rows AS dropped_rows,
    kept_rows - loaded_rows AS rejected_rows,
    loaded_rows
FROM counts
