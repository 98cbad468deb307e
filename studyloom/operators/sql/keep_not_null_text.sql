SELECT * FROM raw_accounts WHERE NOT regexp_full_match(gender, '(?i) *null *')
