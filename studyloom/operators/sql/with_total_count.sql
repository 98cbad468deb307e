SELECT *, (SELECT count(*) FROM raw_accounts) AS total_rows FROM raw_accounts
