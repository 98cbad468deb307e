SELECT if(regexp_full_match(winner, ' *[+-]?\d+ *'), try_cast(winner AS INT), NULL) AS status
FROM (
    SELECT first(status ORDER BY n DESC, status) AS winner
    FROM (SELECT status, count(status) AS n FROM raw_applications GROUP BY status)
)
