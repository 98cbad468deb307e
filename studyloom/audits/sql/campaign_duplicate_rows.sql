SELECT *, count(*) AS duplicate_count FROM raw_campaigns GROUP BY ALL HAVING duplicate_count > 1
