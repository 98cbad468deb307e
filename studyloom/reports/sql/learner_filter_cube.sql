-- uses: master_rows
SELECT
    grouping(country, gender, category, apply_year)::INT AS unused_mask,
    country,
    gender,
    category,
    apply_year,
    count(*) AS applications,
    count(DISTINCT learner_id) AS learners,
    count(DISTINCT institution) AS institutions
FROM (SELECT *, year(apply_date)::INT AS apply_year FROM master_rows)
GROUP BY CUBE (country, gender, category, apply_year)
HAVING applications > 0
