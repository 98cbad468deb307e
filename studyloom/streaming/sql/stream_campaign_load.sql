-- uses: ingest_campaign_exports
WITH voted AS (
    SELECT *, count(campaign_name) OVER (PARTITION BY export_id, campaign_name) AS votes
    FROM ingest_campaign_exports
),
fills AS (
    SELECT
        export_id,
        first(campaign_name ORDER BY votes DESC, campaign_name) AS usual_name,
        round(avg(outbound_clicks))::INT AS usual_clicks,
        round(avg(landing_page_views))::INT AS usual_views,
        replace(sum(cpc)::TEXT, '.', '')::HUGEINT AS units,
        count(cpc) * 100000000 AS cent,
        (sign(units) * ((abs(units) + cent // 2) // cent))::DECIMAL(20, 0) * 0.01 AS usual_cpc
    FROM voted
    GROUP BY export_id
),
labelled AS (
    SELECT
        *,
        [ifnull(campaign_name, usual_name), delivery_status, delivery_level, result_type] AS labels,
        list_transform(labels, lambda text: array_to_string(list_transform(
            regexp_extract_all(text, '[\pL\p{Nd}]+|[^\pL\p{Nd}]+'),
            lambda word: upper(word[1]) || lower(word[2:])), '')) AS titles
    FROM ingest_campaign_exports
    JOIN fills USING (export_id)
)
SELECT DISTINCT
    export_id,
    ad_account_name,
    titles[1] AS campaign_name,
    titles[2] AS delivery_status,
    titles[3] AS delivery_level,
    reach,
    ifnull(outbound_clicks, usual_clicks) AS outbound_clicks,
    ifnull(landing_page_views, usual_views) AS landing_page_views,
    titles[4] AS result_type,
    results,
    cost_per_result,
    amount_spent,
    ifnull(cpc, usual_cpc)::DECIMAL(28, 10) AS cpc,
    reporting_starts
FROM labelled
WHERE len(list_filter(list_append(labels, ad_account_name), lambda text: length(text) > 150)) = 0
