-- uses: examined_applications
SELECT raw.* FROM examined_applications WHERE NOT dropped
