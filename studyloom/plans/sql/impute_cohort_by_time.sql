-- uses: flagged_applications
WITH gaps AS (
    SELECT DISTINCT learner_id, apply_date FROM flagged_applications WHERE cohort_filled
),
donations AS (
    SELECT
        learner_id,
        gap.apply_date,
        true AS cohort_filled,
        false AS date_filled,
        first(donor.assigned_cohort ORDER BY donor.apply_date DESC, donor.assigned_cohort) AS given
    FROM gaps AS gap
    JOIN flagged_applications AS donor USING (learner_id)
    WHERE donor.apply_date <= gap.apply_date AND NOT donor.cohort_filled AND NOT donor.date_filled
        AND upper(donor.assigned_cohort) <> 'NULL'
    GROUP BY learner_id, gap.apply_date
)
SELECT
    enrollment_id,
    learner_id,
    ifnull(given, assigned_cohort) AS assigned_cohort,
    apply_date,
    status,
    CASE WHEN NOT cohort_filled THEN 'stated' WHEN given IS NULL THEN 'table' ELSE 'earlier' END
        AS cohort_source
FROM flagged_applications
LEFT JOIN donations USING (learner_id, apply_date, cohort_filled, date_filled)
