-- The report rows with labels of an allowed length, title-cased but not filled.
SELECT * EXCLUDE (titles) REPLACE (
    titles[1] AS campaign_name,
    titles[2] AS delivery_status,
    titles[3] AS delivery_level,
    titles[4] AS result_type
)
FROM (
    SELECT *, list_transform(
        [campaign_name, delivery_status, delivery_level, result_type],
        lambda text: array_to_string(list_transform(
            regexp_extract_all(text, '[\pL\p{Nd}]+|[^\pL\p{Nd}]+'),
            lambda word: upper(word[1]) || lower(word[2:])), '')) AS titles
    FROM raw_campaigns
    WHERE greatest(0, length(ad_account_name), length(campaign_name), length(delivery_status),
                   length(delivery_level), length(result_type)) <= 150
)
