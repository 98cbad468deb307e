-- uses: master_rows
SELECT
    gender,
    degree,
    CASE
        WHEN age BETWEEN 0 AND 17 THEN '0-17'
        WHEN age BETWEEN 18 AND 24 THEN '18-24'
        WHEN age BETWEEN 25 AND 34 THEN '25-34'
        WHEN age BETWEEN 35 AND 99 THEN '35-99'
        ELSE 'UNKNOWN'
    END AS age_band,
    count(DISTINCT learner_id) AS learners,
    count(*) AS applications,
    applications / learners AS applications_per_learner
FROM (SELECT *, 2025 - year(birthdate) AS age FROM master_rows)
GROUP BY gender, degree, age_band
