-- uses: clean_accounts
SELECT * FROM clean_accounts
