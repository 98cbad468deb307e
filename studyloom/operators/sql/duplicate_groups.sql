SELECT *, count(*) AS duplicate_count FROM raw_applications GROUP BY ALL HAVING duplicate_count > 1
