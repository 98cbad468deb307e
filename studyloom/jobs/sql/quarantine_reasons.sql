-- uses: clean_accounts, clean_profiles, examined_applications, clean_cohorts, clean_opportunities
WITH kept (table_name, key_column, key_value, bad_column, loaded) AS (
    SELECT 'accounts', 'user_id', user_id, failures[1].field,
           user_id IN (SELECT user_id FROM clean_accounts)
    FROM account_versions WHERE update_id IS NULL AND NOT dropped
    UNION ALL
    SELECT 'profiles', 'learner_id', id, NULL, id IN (SELECT learner_id FROM clean_profiles)
    FROM (SELECT regexp_extract(learner_id, '#([^#]*)', 1) AS id FROM raw_profiles)
    UNION ALL
    SELECT 'cohorts', 'cohort_code', cohort_code, failures[1].field,
           cohort_code IN (SELECT cohort_code FROM clean_cohorts)
    FROM examined_cohorts
    UNION ALL
    SELECT 'opportunities', 'opportunity_id', opportunity_id, NULL,
           opportunity_id IN (SELECT opportunity_id FROM clean_opportunities)
    FROM require_fields
),
rejected AS (
    SELECT
        table_name,
        CASE
            WHEN bad_column IS NOT NULL THEN 'invalid ' || bad_column
            WHEN key_value IS NULL THEN 'missing ' || key_column
            WHEN NOT loaded THEN 'shared key'
            WHEN row_number() OVER (PARTITION BY table_name, key_value, bad_column) > 1
                THEN 'surplus copy'
        END AS reason
    FROM kept
    UNION ALL
    SELECT 'applications', if(bad_date, 'invalid apply_date', 'invalid status')
    FROM examined_applications WHERE bad_date OR bad_status
)
SELECT *, count(*) AS row_count FROM rejected WHERE reason IS NOT NULL GROUP BY ALL
