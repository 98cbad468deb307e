-- uses: master_rows
SELECT
    learner_id,
    country,
    count(*) AS applications,
    count(DISTINCT opportunity_name) AS opportunities,
    min(apply_date) AS first_apply_date,
    max(apply_date) AS last_apply_date,
    first(status ORDER BY apply_date DESC NULLS LAST, status DESC NULLS LAST) AS latest_status,
    first(category ORDER BY category_rows DESC, category) AS top_category
FROM (SELECT *, count(*) OVER (PARTITION BY learner_id, category) AS category_rows FROM master_rows)
GROUP BY ALL
