-- uses: account_versions, examined_cohorts, require_fields
WITH keys (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'raw_accounts', user_id, count(*), count(DISTINCT raw)
    FROM account_versions WHERE update_id IS NULL AND NOT dropped GROUP BY ALL
    UNION ALL
    SELECT 'raw_profiles', regexp_extract(learner_id, '#([^#]*)', 1), count(*), count(DISTINCT raw)
    FROM raw_profiles AS raw GROUP BY ALL
    UNION ALL
    SELECT 'raw_cohorts', cohort_code, count(*), count(DISTINCT raw)
    FROM examined_cohorts GROUP BY ALL
    UNION ALL
    SELECT 'raw_opportunities', opportunity_id, count(*), count(DISTINCT raw)
    FROM require_fields AS raw GROUP BY ALL
)
SELECT * FROM keys WHERE key_value IS NULL OR row_count > 1
