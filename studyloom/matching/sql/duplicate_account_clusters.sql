-- uses: clean_accounts
WITH RECURSIVE usable AS (
    SELECT DISTINCT email, regexp_extract(email, '^([^@]*)@', 1) AS mailbox, birthdate
    FROM clean_accounts
    WHERE mailbox <> ''
),
links AS (
    SELECT a.email, b.email AS linked FROM usable AS a JOIN usable AS b USING (mailbox, birthdate)
),
reach (email, user_id) AS (
    SELECT email, user_id FROM clean_accounts SEMI JOIN usable USING (email)
    UNION
    SELECT linked, user_id FROM reach JOIN links USING (email)
),
clusters AS (
    SELECT email, min(user_id) AS least_id, count(*) AS accounts FROM reach GROUP BY email
)
SELECT user_id, ifnull(least_id, user_id) AS cluster_id, ifnull(accounts, 1) AS cluster_size
FROM clean_accounts
LEFT JOIN clusters USING (email)
