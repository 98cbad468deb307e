-- uses: mode_text, junk_majors
WITH tidy AS (
    SELECT
        regexp_extract(learner_id, '#([^#]*)', 1) AS learner_id,
        upper(trim(COLUMNS(* EXCLUDE (learner_id)), ' '))
    FROM raw_profiles
),
filled AS (
    SELECT DISTINCT
        learner_id,
        if(degree <> 'NULL', degree, (SELECT degree FROM mode_text)) AS degree,
        if(institution <> 'NULL', institution, (SELECT institution FROM mode_text)) AS institution,
        CASE
            WHEN major IS NULL THEN (SELECT major FROM mode_text)
            WHEN major IN (FROM junk_majors) THEN 'UNKNOWN'
            ELSE major
        END AS major,
        if(country <> 'NULL', country, 'UNKNOWN') AS country
    FROM tidy
)
SELECT * FROM filled QUALIFY count(learner_id) OVER (PARTITION BY learner_id) = 1
