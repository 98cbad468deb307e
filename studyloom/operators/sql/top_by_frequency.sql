SELECT
    institution,
    count(*) AS row_count,
    row_number() OVER (ORDER BY row_count DESC, institution)::INT AS rank_no
FROM raw_profiles
WHERE institution IS NOT NULL
GROUP BY institution
QUALIFY rank_no <= 5
