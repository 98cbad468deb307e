-- uses: listed_applications
WITH steps AS (
    SELECT DISTINCT enrollment_id, opportunity_id, epoch_us(apply_date) AS micros
    FROM listed_applications
    WHERE enrollment_id <> '' AND NOT date_filled
),
moves AS (
    SELECT
        opportunity_id AS from_opportunity,
        lead(opportunity_id) OVER way AS to_opportunity,
        lead(micros) OVER way - micros AS gap
    FROM steps
    WINDOW way AS (PARTITION BY enrollment_id ORDER BY micros, opportunity_id)
)
SELECT
    from_opportunity,
    to_opportunity,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_opportunity) AS share,
    avg(gap) / 86400e6 AS mean_gap_days
FROM moves
WHERE to_opportunity IS NOT NULL
GROUP BY from_opportunity, to_opportunity
