-- uses: raw_cells
SELECT
    table_name,
    column_name,
    regexp_replace(regexp_replace(raw_value, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count,
    min(raw_value) AS example
FROM raw_cells
WHERE raw_value IS NOT NULL AND column_name IN (
    'user_create_date', 'user_last_modified_date', 'birthdate', 'zip', 'apply_date', 'status',
    'start_date', 'end_date', 'size'
)
GROUP BY ALL
