SELECT DISTINCT * FROM raw_campaigns
