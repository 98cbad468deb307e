-- uses: account_versions, flagged_applications
SELECT DISTINCT user_id, user_create_date, learner_id AS opportunity_id, apply_date
FROM account_versions
JOIN flagged_applications ON enrollment_id = user_id
WHERE update_id IS NULL AND user_id <> '' AND NOT date_filled
    AND apply_date >= user_create_date AND apply_date < user_create_date + INTERVAL 168 HOURS
