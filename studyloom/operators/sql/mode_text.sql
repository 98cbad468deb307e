WITH votes AS (
    SELECT field, answer, count(*) AS n
    FROM raw_profiles UNPIVOT (answer FOR field IN (degree, institution, major))
    WHERE NOT regexp_full_match(answer, ' *(NULL)? *')
    GROUP BY ALL
),
winners AS (
    SELECT field, upper(first(answer ORDER BY n DESC, answer)) AS answer FROM votes GROUP BY field
)
SELECT
    min(answer) FILTER (field = 'degree') AS degree,
    min(answer) FILTER (field = 'institution') AS institution,
    min(answer) FILTER (field = 'major') AS major
FROM winners
