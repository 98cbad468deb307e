SELECT * FROM raw_accounts WHERE regexp_full_match(birthdate, '\d\d-\d\d-\d{4}')
