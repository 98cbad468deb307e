SELECT learner_id, if(tidy <> 'NULL', tidy, 'UNKNOWN') AS country
FROM (SELECT learner_id, upper(trim(country, ' ')) AS tidy FROM raw_profiles)
