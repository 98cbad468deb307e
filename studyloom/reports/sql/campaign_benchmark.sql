-- uses: campaign_cost_efficiency
WITH costs AS (
    SELECT
        result_type,
        campaign_name,
        replace(amount_spent::TEXT, '.', '')::HUGEINT AS units,
        results::HUGEINT * 10000 AS step,
        (((units + step // 2) // step)::DECIMAL(31, 0) * 0.000001)::DECIMAL(38, 6) AS cost
    FROM campaign_cost_efficiency
    WHERE result_type IS NOT NULL AND amount_spent > 0 AND results > 0
),
kinds AS (
    SELECT result_type, count(*) AS peers, list_sort(list(cost))[(peers + 1) // 2] AS median_cost
    FROM costs
    GROUP BY result_type
)
SELECT
    result_type,
    campaign_name,
    cost AS cost_per_result,
    peers,
    rank() OVER (PARTITION BY result_type ORDER BY cost) AS rank_no,
    median_cost,
    cost < median_cost AS cost_effective
FROM costs
JOIN kinds USING (result_type)
