-- uses: learner_kpis, learners_by_country, cohort_trend, campaign_cost_efficiency
SELECT page, extract_name, row_count, ifnull(total, 0)::BIGINT AS control_total
FROM (
    SELECT 1, 'learner_kpis', count(*), sum(applications) FROM learner_kpis
    UNION ALL
    SELECT 2, 'learners_by_country', count(*), sum(applications) FROM learners_by_country
    UNION ALL
    SELECT 3, 'cohort_trend', count(*), sum(applications) FROM cohort_trend
    UNION ALL
    SELECT 4, 'campaign_cost_efficiency', count(*), sum(outbound_clicks)
    FROM campaign_cost_efficiency
) AS extracts (page, extract_name, row_count, total)
