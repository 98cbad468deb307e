-- uses: clean_campaigns
WITH copies AS (
    SELECT 'raw' AS stage, *, count(*) AS n FROM raw_campaigns GROUP BY ALL
    UNION ALL
    SELECT 'cleaned', *, 1 FROM clean_campaigns
)
SELECT
    stage,
    ifnull(sum(n), 0)::BIGINT AS row_count,
    ifnull(sum(n) FILTER (campaign_name IS NULL), 0)::BIGINT AS campaign_name_nulls,
    ifnull(sum(n) FILTER (outbound_clicks IS NULL), 0)::BIGINT AS outbound_clicks_nulls,
    ifnull(sum(n) FILTER (landing_page_views IS NULL), 0)::BIGINT AS landing_page_views_nulls,
    ifnull(sum(n) FILTER (cpc IS NULL), 0)::BIGINT AS cpc_nulls,
    count(*) FILTER (n > 1) AS duplicate_groups
FROM (VALUES ('raw'), ('cleaned')) AS stages (stage)
LEFT JOIN copies USING (stage)
GROUP BY stage
