SELECT * FROM raw_profiles WHERE NOT regexp_full_match(degree, ' *(NULL)? *')
