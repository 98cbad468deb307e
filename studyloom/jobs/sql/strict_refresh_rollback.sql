-- uses: refresh_learner_tables
SELECT
    table_name,
    rejected_rows AS blocking_rows,
    if(sum(rejected_rows) OVER () = 0, 2, 1) AS visible_run,
    loaded_rows AS visible_rows
FROM refresh_learner_tables
