SELECT enrollment_id AS learner, learner_id AS opportunity, assigned_cohort AS cohort
FROM raw_applications
