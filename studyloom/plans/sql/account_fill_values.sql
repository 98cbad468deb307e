WITH votes AS (
    SELECT field, answer, count(*) AS n
    FROM raw_accounts UNPIVOT (answer FOR field IN (gender, city, zip, state))
    WHERE if(field = 'zip', regexp_full_match(answer, ' *[0-9]+ *'),
             NOT regexp_full_match(answer, '(?i) *null *'))
    GROUP BY ALL
),
winners AS (
    SELECT field, first(answer ORDER BY n DESC, answer) AS answer FROM votes GROUP BY field
),
middle AS (
    SELECT list(birthdate ORDER BY birthdate NULLS LAST)[(count(birthdate) + 1) // 2] AS answer
    FROM raw_accounts
)
SELECT
    (SELECT upper(answer) FROM winners WHERE field = 'gender') AS gender,
    (SELECT upper(answer) FROM winners WHERE field = 'city') AS city,
    (SELECT try_cast(answer AS BIGINT) FROM winners WHERE field = 'zip') AS zip,
    (SELECT upper(answer) FROM winners WHERE field = 'state') AS state,
    (SELECT try_strptime(answer, '%d-%m-%Y')::DATE FROM middle
     WHERE regexp_full_match(answer, '\d\d-\d\d-\d{4}') AND answer NOT LIKE '%0000') AS birthdate
