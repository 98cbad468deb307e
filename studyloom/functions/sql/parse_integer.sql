-- uses: examined_applications
SELECT raw.status AS raw_value, stated_status AS status FROM examined_applications
