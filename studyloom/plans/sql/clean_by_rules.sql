-- uses: junk_majors
WITH tidy AS (
    SELECT
        learner_id,
        upper(trim(
            regexp_replace(COLUMNS(* EXCLUDE (learner_id)), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' '))
    FROM raw_profiles
),
placeholders AS (
    SELECT answer FROM junk_majors UNION ALL VALUES (''), ('N/A')
),
answers AS (
    SELECT
        learner_id,
        if(degree IN (FROM placeholders), NULL, degree) AS degree,
        if(institution IN (FROM placeholders), NULL, institution) AS institution,
        if(major IN (FROM placeholders), NULL, major) AS major,
        if(country IN (FROM placeholders), NULL, country) AS country
    FROM tidy
),
winners AS (
    SELECT field, first(answer ORDER BY n DESC, answer) AS answer
    FROM (
        SELECT field, answer, count(*) AS n
        FROM answers UNPIVOT (answer FOR field IN (degree, major))
        GROUP BY ALL
    )
    GROUP BY field
)
SELECT
    learner_id,
    ifnull(a.degree, (SELECT answer FROM winners WHERE field = 'degree')) AS degree,
    ifnull(a.institution, 'UNKNOWN') AS institution,
    ifnull(a.major, (SELECT answer FROM winners WHERE field = 'major')) AS major,
    ifnull(a.country, 'UNKNOWN') AS country,
    (4 - list_count([a.degree, a.institution, a.major, a.country]))::INT AS missing_values
FROM answers AS a
WHERE coalesce(a.degree, a.institution, a.major) IS NOT NULL
