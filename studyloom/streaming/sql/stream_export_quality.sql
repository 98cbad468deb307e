-- uses: export_lines
WITH months AS (
    SELECT date_trunc('month', exported_at)::DATE AS export_month, count(*) AS deliveries,
           count(DISTINCT export_id) AS files
    FROM campaign_exports
    GROUP BY ALL
)
SELECT
    months.*,
    count(*) FILTER (valid) AS records,
    count(*) FILTER (NOT valid) AS rejected_lines,
    count(*) FILTER (valid AND fields[2] IS NULL) AS campaign_name_nulls,
    count(*) FILTER (valid AND fields[6] IS NULL) AS outbound_clicks_nulls,
    count(*) FILTER (valid AND fields[7] IS NULL) AS landing_page_views_nulls,
    count(*) FILTER (valid AND fields[12] IS NULL) AS cpc_nulls
FROM months
LEFT JOIN export_lines ON date_trunc('month', exported_at) = export_month
GROUP BY ALL
