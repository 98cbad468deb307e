-- uses: ingest_campaign_exports
WITH winners AS (
    SELECT * EXCLUDE (line_no, exported_at)
    FROM ingest_campaign_exports
    JOIN (SELECT DISTINCT export_id, exported_at FROM campaign_exports) USING (export_id)
    WHERE ad_account_name IS NOT NULL AND campaign_name IS NOT NULL AND reporting_starts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY upper(ad_account_name), upper(campaign_name), reporting_starts
        ORDER BY exported_at DESC, export_id DESC, line_no DESC
    )
)
SELECT old.*
FROM raw_campaigns AS old
ANTI JOIN winners AS w
    ON upper(w.ad_account_name) = upper(old.ad_account_name)
    AND upper(w.campaign_name) = upper(old.campaign_name)
    AND w.reporting_starts = old.reporting_starts
UNION ALL BY NAME
SELECT * FROM winners
