SELECT upper(first(code ORDER BY n DESC, code)) AS assigned_cohort
FROM (SELECT assigned_cohort AS code, count(*) AS n FROM raw_applications GROUP BY ALL)
WHERE regexp_matches(code, '[^ ]')
