WITH pairs AS (
    SELECT night, state, lag(state) OVER (PARTITION BY account_id ORDER BY night) AS earlier FROM deliveries
), counts AS (
    SELECT extracted_at, night,
           count(state) FILTER (earlier IS NULL) AS inserted,
           count(earlier) FILTER (earlier IS DISTINCT FROM state) AS changed,
           count(earlier) FILTER (earlier IS NOT DISTINCT FROM state) AS unchanged
    FROM nights LEFT JOIN pairs USING (night)
    GROUP BY ALL
)
SELECT extracted_at, inserted, changed, unchanged,
       (SELECT count(DISTINCT account_id) FROM deliveries d WHERE d.night < c.night)
           - changed - unchanged AS retained,
       unchanged / nullif(changed + unchanged, 0) AS saved_share
FROM counts c
