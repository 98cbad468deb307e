-- uses: clean_accounts, clean_cohorts, flagged_applications
WITH checks (check_name, faults) AS (
    SELECT 'modified_before_created', list(user_last_modified_date < user_create_date)
    FROM clean_accounts
    UNION ALL
    SELECT 'born_after_signup', list(birthdate > user_create_date::DATE) FROM clean_accounts
    UNION ALL
    SELECT 'ends_before_start', list(end_date < start_date) FROM clean_cohorts
    UNION ALL
    SELECT 'applied_before_signup', list(apply_date < user_create_date)
    FROM flagged_applications JOIN clean_accounts ON user_id = enrollment_id
    WHERE NOT date_filled
    UNION ALL
    SELECT 'applied_after_end', list(apply_date > end_date)
    FROM flagged_applications JOIN clean_cohorts ON cohort_code = assigned_cohort
    WHERE NOT date_filled
)
SELECT
    check_name,
    ifnull(list_count(faults), 0) AS checked_rows,
    ifnull(len(list_filter(faults, lambda fault: fault)), 0) AS failed_rows
FROM checks
