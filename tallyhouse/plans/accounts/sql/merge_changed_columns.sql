WITH pairs AS (
    SELECT d AS b, lag(d) OVER (PARTITION BY account_id ORDER BY night) AS a FROM deliveries d
    QUALIFY a IS NOT NULL
), cells(pair, column_name, changed, nulled, recased) AS (
    SELECT b.row_id, 'account_name', a.account_name IS DISTINCT FROM b.account_name,
           (a.account_name IS NULL) <> (b.account_name IS NULL), lower(a.account_name) = lower(b.account_name)
    FROM pairs UNION ALL
    SELECT b.row_id, 'email', a.email IS DISTINCT FROM b.email,
           (a.email IS NULL) <> (b.email IS NULL), lower(a.email) = lower(b.email)
    FROM pairs UNION ALL
    SELECT b.row_id, 'city', a.city IS DISTINCT FROM b.city,
           (a.city IS NULL) <> (b.city IS NULL), lower(a.city) = lower(b.city)
    FROM pairs UNION ALL
    SELECT b.row_id, 'segment', a.segment IS DISTINCT FROM b.segment,
           (a.segment IS NULL) <> (b.segment IS NULL), lower(a.segment) = lower(b.segment)
    FROM pairs UNION ALL
    SELECT b.row_id, 'score', a.score IS DISTINCT FROM b.score, (a.score IS NULL) <> (b.score IS NULL), false
    FROM pairs UNION ALL
    SELECT b.row_id, 'tags', a.tags IS DISTINCT FROM b.tags, (a.tags IS NULL) <> (b.tags IS NULL), false
    FROM pairs UNION ALL
    SELECT b.row_id, 'last_seen_at', a.last_seen_at IS DISTINCT FROM b.last_seen_at,
           (a.last_seen_at IS NULL) <> (b.last_seen_at IS NULL), false
    FROM pairs
), differences AS (
    SELECT *, count(*) OVER (PARTITION BY pair) AS together FROM cells WHERE changed
)
SELECT column_name, count(pair) AS changes, count(*) FILTER (together = 1) AS sole_changes,
       count(*) FILTER (nulled) AS null_changes, count(*) FILTER (recased) AS case_changes
FROM (SELECT unnest(['account_name', 'email', 'city', 'segment', 'score', 'tags', 'last_seen_at']) AS column_name)
LEFT JOIN differences USING (column_name)
GROUP BY column_name
