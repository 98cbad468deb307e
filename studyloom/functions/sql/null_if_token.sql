SELECT status AS raw_value, if(status IN ('', 'NULL'), NULL, status) AS status FROM raw_applications
