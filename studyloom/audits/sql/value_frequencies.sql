-- uses: raw_cells
SELECT
    table_name,
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value)::INT AS rank_no,
    raw_value,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM raw_cells
WHERE raw_value IS NOT NULL AND column_name IN (
    'gender', 'city', 'zip', 'state', 'degree', 'institution', 'major', 'assigned_cohort',
    'status', 'opportunity_name', 'category', 'campaign_name'
)
GROUP BY table_name, column_name, raw_value
QUALIFY rank_no <= 10
