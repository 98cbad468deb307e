SELECT learner_id AS raw_value, regexp_extract(learner_id, '#([^#]*)', 1) AS learner_id
FROM raw_profiles
