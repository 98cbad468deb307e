-- uses: account_versions, examined_applications, examined_cohorts, raw_cells
WITH failed (table_name, column_name, raw_value) AS (
    SELECT 'raw_accounts', unnest(failures, recursive := true)
    FROM account_versions WHERE update_id IS NULL AND NOT dropped
    UNION ALL
    SELECT 'raw_applications', 'apply_date', raw.apply_date
    FROM examined_applications WHERE bad_date
    UNION ALL
    SELECT 'raw_applications', 'status', raw.status FROM examined_applications WHERE bad_status
    UNION ALL
    SELECT 'raw_cohorts', unnest(failures, recursive := true) FROM examined_cohorts
    UNION ALL
    SELECT table_name, column_name, raw_value
    FROM raw_cells WHERE table_name = 'raw_campaigns' AND length(raw_value) > 150
)
SELECT *, count(*) AS row_count FROM failed GROUP BY ALL
