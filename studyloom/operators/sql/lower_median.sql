-- uses: parse_guarded_date
SELECT list(birthdate ORDER BY birthdate NULLS LAST)[(count(birthdate) + 1) // 2] AS birthdate
FROM parse_guarded_date
