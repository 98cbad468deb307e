-- uses: export_lines
SELECT
    export_id,
    line_no,
    fields[1] AS ad_account_name,
    fields[2] AS campaign_name,
    fields[3] AS delivery_status,
    fields[4] AS delivery_level,
    try_cast(fields[5] AS INT) AS reach,
    try_cast(fields[6] AS INT) AS outbound_clicks,
    try_cast(fields[7] AS INT) AS landing_page_views,
    fields[8] AS result_type,
    try_cast(fields[9] AS INT) AS results,
    try_cast(fields[10] AS DECIMAL(28, 10)) AS cost_per_result,
    try_cast(fields[11] AS DECIMAL(28, 10)) AS amount_spent,
    try_cast(fields[12] AS DECIMAL(28, 10)) AS cpc,
    try_cast(fields[13] AS TIMESTAMP) AS reporting_starts
FROM export_lines
WHERE valid
