SELECT user_id AS raw_value, trim(user_id, ' ') AS user_id FROM raw_accounts
