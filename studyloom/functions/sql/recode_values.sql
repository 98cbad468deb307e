SELECT raw_value, if(tidy = 'DON%27T WANT TO SPECIFY', 'DO NOT WANT TO SPECIFY', tidy) AS gender
FROM (SELECT gender AS raw_value, upper(trim(gender, ' ')) AS tidy FROM raw_accounts)
