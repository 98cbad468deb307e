-- uses: clean_accounts, clean_profiles, clean_applications, clean_cohorts, clean_opportunities
SELECT
    gender, birthdate, city, state, profile.learner_id, institution, country, degree, major,
    status, apply_date, cohort_code, start_date, end_date, size, opportunity_name, category
FROM clean_applications AS application
JOIN clean_accounts ON user_id = enrollment_id
JOIN clean_profiles AS profile ON profile.learner_id = enrollment_id
JOIN clean_cohorts ON cohort_code = assigned_cohort
JOIN clean_opportunities ON opportunity_id = application.learner_id
