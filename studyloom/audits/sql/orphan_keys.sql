-- uses: clean_accounts, clean_profiles, clean_applications, clean_cohorts, clean_opportunities
WITH targets (target, key_value) AS (
    SELECT 'account', user_id FROM clean_accounts
    UNION ALL SELECT 'profile', learner_id FROM clean_profiles
    UNION ALL SELECT 'cohort', cohort_code FROM clean_cohorts
    UNION ALL SELECT 'opportunity', opportunity_id FROM clean_opportunities
),
pointers (origin, target, key_value) AS (
    SELECT 'application', 'account', enrollment_id FROM clean_applications
    UNION ALL SELECT 'application', 'profile', enrollment_id FROM clean_applications
    UNION ALL SELECT 'application', 'cohort', assigned_cohort FROM clean_applications
    UNION ALL SELECT 'application', 'opportunity', learner_id FROM clean_applications
    UNION ALL SELECT 'profile', 'account', learner_id FROM clean_profiles
    UNION ALL SELECT 'account', 'profile', user_id FROM clean_accounts
),
orphans AS (
    SELECT origin, target, key_value, count(*) AS row_count
    FROM pointers ANTI JOIN targets USING (target, key_value)
    WHERE key_value IS NOT NULL
    GROUP BY ALL
)
SELECT
    origin || '_' || target AS link,
    key_value,
    row_count,
    EXISTS (
        FROM targets AS t
        WHERE t.target = o.target AND upper(trim(t.key_value, ' ')) = upper(trim(o.key_value, ' '))
    ) AS repairable
FROM orphans AS o
