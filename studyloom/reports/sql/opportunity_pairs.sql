-- uses: listed_applications
WITH choices AS (
    SELECT *, count(*) OVER (PARTITION BY opportunity_id) AS learners
    FROM (SELECT DISTINCT enrollment_id, opportunity_id FROM listed_applications)
    WHERE enrollment_id <> ''
)
SELECT
    a.opportunity_id AS opportunity_a,
    b.opportunity_id AS opportunity_b,
    count(*) AS shared_learners,
    a.learners AS learners_a,
    b.learners AS learners_b,
    shared_learners * (SELECT count(DISTINCT enrollment_id) FROM choices)
        / (learners_a * learners_b) AS lift
FROM choices AS a
JOIN choices AS b ON a.enrollment_id = b.enrollment_id AND a.opportunity_id < b.opportunity_id
GROUP BY opportunity_a, opportunity_b, learners_a, learners_b
