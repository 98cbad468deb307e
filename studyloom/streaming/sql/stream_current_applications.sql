-- uses: examined_applications
SELECT
    enrollment_id,
    learner_id AS opportunity_id,
    stated_cohort AS assigned_cohort,
    stated_date AS apply_date,
    stated_status AS status
FROM examined_applications
WHERE stated_date IS NOT NULL AND NOT bad_status AND enrollment_id <> '' AND learner_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY enrollment_id, learner_id
    ORDER BY stated_date DESC, stated_status DESC NULLS LAST, stated_cohort DESC NULLS LAST
)
