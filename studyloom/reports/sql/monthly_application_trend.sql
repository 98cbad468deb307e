-- uses: listed_applications
WITH busy AS (
    SELECT category, date_trunc('month', apply_date) AS month, count(*) AS n
    FROM listed_applications
    WHERE NOT date_filled
    GROUP BY ALL
),
calendar AS (
    SELECT category, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM busy
    GROUP BY category
),
months AS (
    SELECT category, month::DATE AS apply_month, ifnull(n, 0) AS applications
    FROM calendar LEFT JOIN busy USING (category, month)
)
SELECT
    *,
    (sum(applications) OVER timeline)::BIGINT AS running_applications,
    lag(applications, 12) OVER timeline AS year_before,
    (applications - year_before) / nullif(year_before, 0) AS growth
FROM months
WINDOW timeline AS (PARTITION BY category ORDER BY apply_month)
