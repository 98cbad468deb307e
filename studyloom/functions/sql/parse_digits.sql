SELECT zip AS raw_value, try_cast(regexp_extract(zip, '^ *([0-9]+) *$', 1) AS BIGINT) AS zip
FROM raw_accounts
