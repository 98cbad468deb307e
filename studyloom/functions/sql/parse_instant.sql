-- uses: examined_applications
SELECT raw.apply_date AS raw_value, stated_date AS apply_date FROM examined_applications
