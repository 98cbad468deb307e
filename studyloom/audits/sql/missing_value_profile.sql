-- uses: raw_cells
SELECT
    table_name,
    column_name,
    count(*) FILTER (delivered) AS row_count,
    count(*) FILTER (delivered AND raw_value IS NULL) AS null_count,
    count(*) FILTER (tidy = '') AS blank_count,
    count(*) FILTER (tidy = 'NULL') AS text_null_count,
    count(*) FILTER (tidy NOT IN ('', 'NULL')) AS present_count,
    count(DISTINCT raw_value) FILTER (tidy NOT IN ('', 'NULL')) AS distinct_present
FROM (SELECT *, upper(trim(raw_value, ' ')) AS tidy FROM raw_cells)
GROUP BY ALL
