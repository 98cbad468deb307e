-- uses: junk_majors
SELECT raw_value, if(tidy IN (FROM junk_majors), 'UNKNOWN', tidy) AS major
FROM (SELECT major AS raw_value, upper(trim(major, ' ')) AS tidy FROM raw_profiles)
