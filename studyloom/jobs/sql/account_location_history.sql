-- uses: valid_account_versions
WITH versions AS (
    SELECT user_id, user_last_modified_date AS valid_from,
           {city: city, zip: zip, state: state} AS place
    FROM valid_account_versions
    WHERE valid_from IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, valid_from ORDER BY update_id DESC NULLS LAST
    )
),
moves AS (
    SELECT * FROM versions
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT
    user_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
    place.*
FROM moves
