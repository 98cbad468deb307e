-- uses: clean_campaigns
SELECT
    row_number() OVER (ORDER BY outbound_clicks DESC NULLS LAST, campaign_name NULLS LAST)::INT
        AS rank_no,
    *
FROM (
    SELECT
        campaign_name,
        sum(outbound_clicks)::BIGINT AS outbound_clicks,
        sum(landing_page_views)::BIGINT AS landing_page_views,
        sum(amount_spent) AS amount_spent
    FROM clean_campaigns
    GROUP BY ALL
)
QUALIFY rank_no <= 10
