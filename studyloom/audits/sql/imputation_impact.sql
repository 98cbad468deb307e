-- uses: raw_cells, account_fill_values, mode_text, usual_cohort, mode_numeric, junk_majors
WITH fills (column_name, fill_value) AS (
    SELECT unnest(['gender', 'city', 'zip', 'state']), unnest([gender, city, zip::TEXT, state])
    FROM account_fill_values
    UNION ALL
    SELECT unnest(['degree', 'institution', 'major']), unnest([degree, institution, major])
    FROM mode_text
    UNION ALL
    SELECT 'assigned_cohort', assigned_cohort FROM usual_cohort
    UNION ALL
    SELECT 'status', status::TEXT FROM mode_numeric
),
cells AS (
    SELECT
        *,
        upper(trim(raw_value, ' ')) AS tidy,
        raw_value IS NULL OR CASE
            WHEN column_name IN ('gender', 'degree', 'institution') THEN tidy = 'NULL'
            WHEN column_name IN ('city', 'state', 'assigned_cohort') THEN tidy = ''
            WHEN column_name = 'zip' THEN NOT regexp_full_match(tidy, '\d+')
            WHEN column_name = 'status' THEN tidy = '' OR raw_value = 'NULL'
            ELSE false
        END AS missing,
        CASE
            WHEN column_name IN ('zip', 'status')
                THEN try_cast(regexp_extract(tidy, '^[+-]?\d+$') AS BIGINT)::TEXT
            WHEN column_name = 'assigned_cohort' THEN trim(raw_value, ' ')
            WHEN column_name = 'major' AND tidy IN (FROM junk_majors) THEN 'UNKNOWN'
            WHEN column_name = 'gender' AND tidy = 'DON%27T WANT TO SPECIFY'
                THEN 'DO NOT WANT TO SPECIFY'
            ELSE tidy
        END AS cleaned
    FROM raw_cells
    JOIN fills USING (column_name)
)
SELECT
    column_name,
    fill_value,
    count(*) FILTER (delivered) AS row_count,
    count(*) FILTER (delivered AND missing) AS filled_rows,
    count(*) FILTER (NOT missing AND cleaned = fill_value) AS stated_rows,
    stated_rows / nullif(row_count - filled_rows, 0) AS share_before,
    (stated_rows + filled_rows) / nullif(row_count, 0) AS share_after
FROM cells
GROUP BY column_name, fill_value
