-- uses: clean_campaigns
SELECT * FROM clean_campaigns UNION ALL SELECT * FROM clean_campaigns
