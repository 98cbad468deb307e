SELECT
    campaign_name AS raw_value,
    array_to_string(list_transform(
        regexp_extract_all(campaign_name, '[\pL\p{Nd}]+|[^\pL\p{Nd}]+'),
        lambda word: upper(word[1]) || lower(word[2:])), '') AS campaign_name
FROM raw_campaigns
