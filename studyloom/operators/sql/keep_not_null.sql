SELECT * FROM raw_campaigns WHERE outbound_clicks IS NOT NULL
