WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text, text AS original,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, at_word, count(*) OVER (PARTITION BY doc_id, passage) AS times
    FROM (
        SELECT doc_id, at_word,
               list(word) OVER (PARTITION BY doc_id ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
        FROM (SELECT doc_id, unnest(range(len(words))) AS at_word, unnest(words) AS word FROM docs)
    )
    WHERE len(passage) = 5
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(at_word, at_word + 5)) AS word FROM windows WHERE times > 1)
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           translate(regexp_replace(line, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal
    FROM (SELECT doc_id, source, md5(text) AS copy, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE line_words > 0
), hosts AS (
    SELECT source, count(DISTINCT [original]) AS host_documents FROM docs GROUP BY source
), counted AS (
    SELECT lines.*, host_documents,
           count(DISTINCT copy) OVER (PARTITION BY lines.source, normal) AS line_documents
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           sum(line_words) FILTER (removed) AS n_removed_words, count(*) FILTER (removed) AS n_removed_lines
    FROM (
        SELECT *, normal <> '' AND (line_documents > greatest(5, 0.01 * host_documents)
                                    OR (line_documents > 100 AND line_words >= 3)) AS removed
        FROM counted
    )
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= 10 AND 2 * n_removed_words <= n_words AS kept,
       n_removed_words, n_removed_lines
FROM measures
