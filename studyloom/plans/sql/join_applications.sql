-- uses: keyed_applications, join_accounts
SELECT a.*, country, state, city FROM keyed_applications AS a JOIN join_accounts USING (learner_id)
