-- uses: cohort_trend
SELECT
    first(start_year ORDER BY size_by_application DESC, start_year) AS peak_year,
    max(size_by_application) AS peak_size,
    max(start_year) AS latest_year,
    first(size_by_application ORDER BY start_year DESC) AS latest_size,
    peak_size - latest_size AS decline,
    decline / nullif(peak_size, 0) AS decline_share
FROM cohort_trend
