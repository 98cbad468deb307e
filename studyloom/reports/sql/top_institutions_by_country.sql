-- uses: master_rows
SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY learners DESC, institution)::INT AS rank_no,
    * EXCLUDE (country)
FROM (
    SELECT country, institution, count(DISTINCT learner_id) AS learners, count(*) AS applications
    FROM master_rows
    WHERE institution <> ''
    GROUP BY ALL
)
QUALIFY rank_no <= 5
