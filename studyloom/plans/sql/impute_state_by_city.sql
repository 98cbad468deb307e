WITH places AS (
    SELECT
        trim(user_id, ' ') AS user_id,
        nullif(nullif(upper(trim(COLUMNS('^(city|state)$'), ' ')), ''), 'NULL')
    FROM raw_accounts
),
winners AS (
    SELECT whole_table, city, first(state ORDER BY n DESC, state) AS usual
    FROM (
        SELECT grouping(city) = 1 AS whole_table, city, state, count(state) AS n
        FROM places
        GROUP BY state, ROLLUP (city)
    )
    GROUP BY ALL
)
SELECT
    user_id,
    city,
    coalesce(p.state, usual, (SELECT usual FROM winners WHERE whole_table)) AS state,
    CASE WHEN p.state IS NOT NULL THEN 'stated' WHEN usual IS NOT NULL THEN 'city' ELSE 'table' END
        AS state_source
FROM places AS p
LEFT JOIN winners USING (city)
