-- uses: clean_campaigns
SELECT count(*) AS row_count FROM clean_campaigns
