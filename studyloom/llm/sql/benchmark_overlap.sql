WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, text FROM benchmark
    )
), item_windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, at_word, array_to_string(ahead[:width], ' ') AS passage
    FROM (
        SELECT doc_id, at_word,
               list(word) OVER (PARTITION BY doc_id ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(range(len(words))) AS at_word, unnest(words) AS word FROM texts)
        WHERE doc_id IS NOT NULL
    )
    JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(at_word, at_word + width)) AS place
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
