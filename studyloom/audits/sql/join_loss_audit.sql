-- uses: clean_accounts, clean_profiles, clean_applications, clean_cohorts, clean_opportunities
SELECT *, applications / sum(applications) OVER () AS share
FROM (
    SELECT
        user_id IS NOT NULL AS has_account,
        profile.learner_id IS NOT NULL AS has_profile,
        cohort_code IS NOT NULL AS has_cohort,
        opportunity_id IS NOT NULL AS has_opportunity,
        count(*) AS applications
    FROM clean_applications AS application
    LEFT JOIN clean_accounts ON user_id = enrollment_id
    LEFT JOIN clean_profiles AS profile ON profile.learner_id = enrollment_id
    LEFT JOIN clean_cohorts ON cohort_code = assigned_cohort
    LEFT JOIN clean_opportunities ON opportunity_id = application.learner_id
    GROUP BY ALL
)
