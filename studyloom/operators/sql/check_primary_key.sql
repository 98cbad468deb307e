SELECT user_id, count(*) AS row_count FROM raw_accounts GROUP BY ALL HAVING count(user_id) <> 1
