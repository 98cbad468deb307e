-- uses: clean_campaigns
SELECT * FROM clean_campaigns
