SELECT city, count(*) AS row_count FROM raw_accounts GROUP BY ALL
