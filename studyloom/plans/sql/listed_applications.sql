-- uses: flagged_applications, clean_opportunities
SELECT a.*, o.opportunity_id, o.category
FROM flagged_applications AS a
JOIN clean_opportunities AS o ON o.opportunity_id = a.learner_id
