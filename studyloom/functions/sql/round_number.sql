SELECT cpc AS raw_value, round(cpc, 2) AS cpc FROM raw_campaigns
