-- uses: clean_accounts, clean_profiles, flagged_applications
WITH signups AS (
    SELECT
        date_trunc('month', user_create_date)::DATE AS signup_month,
        user_id IN (SELECT learner_id FROM clean_profiles) AS profiled,
        (
            SELECT epoch_us(min(apply_date))
            FROM flagged_applications
            WHERE enrollment_id = user_id AND NOT date_filled AND apply_date >= user_create_date
        ) - epoch_us(user_create_date) AS wait
    FROM clean_accounts
    WHERE user_create_date IS NOT NULL
)
SELECT
    signup_month,
    count(*) AS accounts,
    count(*) FILTER (profiled) AS with_profile,
    count(wait) AS applied,
    count(*) FILTER (wait < 168 * 3600e6) AS applied_in_7_days,
    list(wait ORDER BY wait NULLS LAST)[(applied + 1) // 2] // 1000000 AS median_wait_seconds
FROM signups
GROUP BY signup_month
