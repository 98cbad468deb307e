-- uses: audit_cleaning
SELECT * REPLACE (replace(stage, 'cleaned', 'first_load') AS stage) FROM audit_cleaning
UNION ALL
SELECT 'second_load', 2 * COLUMNS(* EXCLUDE (stage, duplicate_groups)), row_count
FROM audit_cleaning
WHERE stage = 'cleaned'
