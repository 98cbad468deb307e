SELECT row_number() OVER (ORDER BY birthdate, user_id NULLS FIRST) AS row_no, birthdate, user_id
FROM raw_accounts
WHERE birthdate IS NOT NULL
