-- uses: account_fill_values
-- Every sign-up (null update_id) and update, cleaned, with what would drop or reject it.
WITH delivered AS (
    SELECT * FROM raw_accounts UNION ALL BY NAME SELECT * FROM account_updates
),
examined AS (
    SELECT
        delivered AS raw,
        upper(trim(email, ' ')) AS email,
        upper(trim(gender, ' ')) AS gender,
        upper(trim(city, ' ')) AS city,
        upper(trim(state, ' ')) AS state,
        regexp_full_match(zip, ' *[0-9]+ *') IS TRUE AS zip_stated,
        regexp_full_match(birthdate, '\d\d-\d\d-\d{4}') IS TRUE AS birthdate_stated,
        if(birthdate LIKE '%0000', NULL, try_strptime(birthdate, '%d-%m-%Y')::DATE) AS born,
        list_transform([user_create_date, user_last_modified_date], lambda t: if(
            regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?Z')
                AND t NOT LIKE '0000%',
            try_cast(t[:-2] AS TIMESTAMP), NULL)) AS times
    FROM delivered
)
SELECT
    raw,
    raw.update_id,
    trim(raw.user_id, ' ') AS user_id,
    if(e.email <> '', e.email, 'UNKNOWN') AS email,
    CASE
        WHEN e.gender IS NULL OR e.gender = 'NULL' THEN (SELECT gender FROM account_fill_values)
        WHEN e.gender = 'DON%27T WANT TO SPECIFY' THEN 'DO NOT WANT TO SPECIFY'
        ELSE e.gender
    END AS gender,
    times[1] AS user_create_date,
    times[2] AS user_last_modified_date,
    if(birthdate_stated, born, (SELECT birthdate FROM account_fill_values)) AS birthdate,
    if(e.city <> '', e.city, (SELECT city FROM account_fill_values)) AS city,
    if(zip_stated, try_cast(raw.zip AS BIGINT), (SELECT zip FROM account_fill_values)) AS zip,
    if(e.state <> '', e.state, (SELECT state FROM account_fill_values)) AS state,
    list_has_all(['', 'NULL', 'null'], list_transform(
        [raw.gender, raw.city, raw.zip, raw.state], lambda t: trim(ifnull(t, ''), ' '))) AS dropped,
    list_filter([
        {field: 'user_create_date', value: if(times[1] IS NULL, raw.user_create_date, NULL)},
        {field: 'user_last_modified_date',
         value: if(times[2] IS NULL, raw.user_last_modified_date, NULL)},
        {field: 'birthdate', value: if(birthdate_stated AND born IS NULL, raw.birthdate, NULL)},
        {field: 'zip', value: if(zip_stated AND try_cast(raw.zip AS BIGINT) IS NULL, raw.zip, NULL)}
    ], lambda failure: failure.value IS NOT NULL) AS failures
FROM examined AS e
