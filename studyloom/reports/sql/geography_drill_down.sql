-- uses: master_rows
SELECT
    (3 - bit_count(grouping(country, state, city)))::INT AS depth,
    country,
    state,
    city,
    count(DISTINCT learner_id) AS learners,
    count(*) AS applications,
    count(DISTINCT opportunity_name) AS opportunities
FROM master_rows
GROUP BY ROLLUP (country, state, city)
