-- uses: clean_accounts, clean_profiles
SELECT * EXCLUDE (user_id) FROM clean_profiles JOIN clean_accounts ON user_id = learner_id
