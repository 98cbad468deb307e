-- uses: master_rows, upsert_accounts
WITH afterwards AS (
    SELECT user_id AS learner_id, gender, birthdate, city, state, count(*) AS master_rows
    FROM upsert_accounts
    JOIN clean_applications AS application ON enrollment_id = user_id
    WHERE user_id IN (SELECT learner_id FROM clean_profiles)
        AND assigned_cohort IN (SELECT cohort_code FROM clean_cohorts)
        AND application.learner_id IN (SELECT opportunity_id FROM clean_opportunities)
    GROUP BY user_id, gender, birthdate, city, state
),
changed AS (
    SELECT * FROM afterwards
    EXCEPT
    SELECT learner_id, gender, birthdate, city, state, count(*) FROM master_rows GROUP BY ALL
)
SELECT
    learner_id,
    if(learner_id IN (SELECT learner_id FROM master_rows), 'update', 'insert') AS change_type,
    * EXCLUDE (learner_id)
FROM changed
