-- Every raw application, cleaned but not filled, with what would drop or reject it.
SELECT
    r AS raw,
    regexp_extract(r.enrollment_id, '#([^#]*)', 1) AS enrollment_id,
    trim(r.learner_id, ' ') AS learner_id,
    regexp_full_match(r.assigned_cohort, ' *') IS NOT FALSE AS cohort_filled,
    regexp_full_match(r.apply_date, '(?i) *null *') IS NOT FALSE AS date_filled,
    regexp_full_match(r.status, ' *|NULL') IS NOT FALSE AS status_filled,
    if(cohort_filled, NULL, trim(r.assigned_cohort, ' ')) AS stated_cohort,
    regexp_extract(
        regexp_replace(trim(r.apply_date, ' '), '^(\d{4})(\d\d)(\d\d)', '\1-\2-\3'),
        '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?'
            || '(?:Z|([+-]\d\d(?::?\d\d)?))?)?$',
        ['day', 'hours', 'minutes', 'seconds', 'shift']
    ) AS iso,
    if(iso['day'] > '0001', make_timestamp(epoch_us(try_cast(
        iso['day'] || ' ' || lpad(iso['hours'], 2, '0') || ':' || lpad(iso['minutes'], 2, '0') || ':'
            || if(iso['seconds'] = '', '00', replace(iso['seconds'], ',', '.'))
            || if(iso['shift'] = '', '+00', iso['shift'])
        AS TIMESTAMPTZ))), NULL) AS stated_date,
    if(regexp_full_match(r.status, ' *[+-]?\d+ *'), try_cast(r.status AS INT), NULL)
        AS stated_status,
    date_filled
        AND regexp_full_match(r.status, ' *') IS NOT FALSE
        AND list_has_all(['NULL'], list_transform(
            [r.enrollment_id, r.learner_id, r.assigned_cohort],
            lambda t: trim(ifnull(t, 'NULL'), ' '))) AS dropped,
    NOT date_filled AND stated_date IS NULL AS bad_date,
    NOT status_filled AND stated_status IS NULL AS bad_status
FROM raw_applications AS r
