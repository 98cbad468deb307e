SELECT city AS raw_value, upper(trim(city, ' ')) AS city FROM raw_accounts
