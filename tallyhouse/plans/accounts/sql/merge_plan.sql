WITH source AS (
    SELECT * FROM deliveries WHERE night = (SELECT max(night) FROM nights)
), target AS (
    SELECT * FROM deliveries WHERE night < (SELECT max(night) FROM nights)
    QUALIFY night = max(night) OVER (PARTITION BY account_id)
)
SELECT account_id,
       CASE WHEN t.night IS NULL THEN 'insert' WHEN s.night IS NULL THEN 'retain'
            WHEN s.state IS DISTINCT FROM t.state THEN 'update' ELSE 'unchanged'
       END AS action,
       list_filter([
           CASE WHEN s.account_name IS DISTINCT FROM t.account_name THEN 'account_name' END,
           CASE WHEN s.email IS DISTINCT FROM t.email THEN 'email' END,
           CASE WHEN s.city IS DISTINCT FROM t.city THEN 'city' END,
           CASE WHEN s.segment IS DISTINCT FROM t.segment THEN 'segment' END,
           CASE WHEN s.score IS DISTINCT FROM t.score THEN 'score' END,
           CASE WHEN s.tags IS DISTINCT FROM t.tags THEN 'tags' END
       ], lambda c: c IS NOT NULL AND s.night IS NOT NULL AND t.night IS NOT NULL) AS changed_columns
FROM source s FULL JOIN target t USING (account_id)
