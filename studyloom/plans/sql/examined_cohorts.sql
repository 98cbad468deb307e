-- The raw cohorts that are not dropped, converted, with the values that would reject them.
WITH converted AS (
    SELECT
        r AS raw,
        list_transform([start_date, end_date], lambda t: if(
            regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND try_cast(t AS DOUBLE) BETWEEN -62135596800000 AND 253402300799999,
            try(make_timestamp((t::DECIMAL(28, 3) * 1000)::BIGINT)), NULL)) AS times,
        if(regexp_full_match(size, ' *[+-]?\d+ *'), try_cast(size AS INT), NULL) AS places
    FROM raw_cohorts AS r
    WHERE regexp_matches(concat(cohort_id, cohort_code), '[^ ]')
        OR coalesce(start_date, end_date, size) IS NOT NULL
)
SELECT
    raw,
    raw.cohort_id,
    raw.cohort_code,
    times[1] AS start_date,
    times[2] AS end_date,
    places AS size,
    list_filter([
        {field: 'start_date', value: if(times[1] IS NULL, raw.start_date, NULL)},
        {field: 'end_date', value: if(times[2] IS NULL, raw.end_date, NULL)},
        {field: 'size', value: if(places IS NULL, raw.size, NULL)}
    ], lambda failure: failure.value IS NOT NULL) AS failures
FROM converted
