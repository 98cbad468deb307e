-- Whole numbers throughout, because the mean of a decimal would be a double.
SELECT ((sign(units) * ((abs(units) + cent // 2) // cent))::DECIMAL(20, 0) * 0.01)::DECIMAL(28, 10)
    AS cpc
FROM (
    SELECT replace(sum(cpc)::TEXT, '.', '')::HUGEINT AS units, count(cpc) * 100000000 AS cent
    FROM raw_campaigns
)
