-- uses: raw_cells
SELECT
    column_name,
    upper(trim(raw_value, ' ')) AS clean_value,
    count(*) AS spellings,
    sum(n)::BIGINT AS row_count,
    first(raw_value ORDER BY n DESC, raw_value) AS top_spelling,
    max(n) AS top_rows
FROM (SELECT column_name, raw_value, count(*) AS n FROM raw_cells GROUP BY ALL)
WHERE column_name IN ('gender', 'city', 'state', 'degree', 'institution', 'major', 'country')
GROUP BY ALL
HAVING spellings > 1
