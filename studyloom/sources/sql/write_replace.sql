-- uses: clean_profiles
SELECT * FROM clean_profiles
