SELECT * FROM raw_applications WHERE regexp_matches(assigned_cohort, '[^ ]')
