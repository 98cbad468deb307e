SELECT
    birthdate AS raw_value,
    if(regexp_full_match(raw_value, '\d\d-\d\d-\d{4}') AND raw_value NOT LIKE '%0000',
       try_strptime(raw_value, '%d-%m-%Y')::DATE, NULL) AS birthdate
FROM raw_accounts
