-- uses: require_fields
SELECT *
FROM (
    SELECT DISTINCT opportunity_id, upper(trim(COLUMNS(* EXCLUDE (opportunity_id)), ' '))
    FROM (
        SELECT * REPLACE (ifnull(opportunity_code, 'UNKNOWN') AS opportunity_code)
        FROM require_fields
    )
)
QUALIFY count(*) OVER (PARTITION BY opportunity_id) = 1
