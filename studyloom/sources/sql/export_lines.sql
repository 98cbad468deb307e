-- Every record line of every file, with its 13 fields and whether all of them convert.
WITH lines AS (
    SELECT export_id, exported_at, generate_subscripts(texts, 1)::INT AS line_no,
           unnest(texts) AS line
    FROM (
        SELECT export_id, exported_at, regexp_split_to_array(csv_text, '\r?\n') AS texts
        FROM (SELECT DISTINCT * FROM campaign_exports)
    )
),
cut AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))) AS fields
    FROM lines
    WHERE line_no > 1 AND line <> ''
)
SELECT
    *,
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){13}')
        AND list_bool_and(list_transform(list_select(fields, [5, 6, 7, 9]), lambda f:
            f IS NULL OR regexp_full_match(f, '[+-]?\d+') AND try_cast(f AS INT) IS NOT NULL))
        AND list_bool_and(list_transform(list_select(fields, [10, 11, 12]), lambda f:
            f IS NULL OR regexp_full_match(f, '[+-]?(\d+\.?|\d*\.\d{1,10}0*)')
                AND try_cast(f AS DECIMAL(28, 10)) IS NOT NULL))
        AND (fields[13] IS NULL OR regexp_full_match(fields[13], '\d{4}-\d\d-\d\d')
            AND fields[13] > '0001' AND try_cast(fields[13] AS DATE) IS NOT NULL) AS valid
FROM cut
