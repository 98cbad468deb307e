-- uses: examined_applications
SELECT max(stated_date) AS apply_date FROM examined_applications
