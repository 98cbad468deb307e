-- uses: master_rows
SELECT
    country,
    count(DISTINCT learner_id) AS learners,
    count(*) AS applications,
    learners / (SELECT count(DISTINCT learner_id) FROM master_rows) AS learner_share
FROM master_rows
GROUP BY country
