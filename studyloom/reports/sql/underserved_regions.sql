-- uses: master_rows
SELECT row_number() OVER (ORDER BY learners, region_name)::INT AS rank_no, *
FROM (
    SELECT
        region_name,
        count(DISTINCT listed.country) AS listed_countries,
        count(DISTINCT m.country) AS reached_countries,
        count(DISTINCT learner_id) AS learners
    FROM country_regions AS listed
    LEFT JOIN master_rows AS m ON m.country = upper(trim(listed.country, ' '))
    GROUP BY region_name
)
QUALIFY rank_no <= 3
