-- uses: keyed_applications, clean_opportunities
SELECT a.*, opportunity_name, category
FROM keyed_applications AS a
JOIN clean_opportunities USING (opportunity_id)
