WITH turns AS (
    SELECT a.account_id, n.extracted_at, d.state
    FROM (SELECT account_id, min(night) AS first_night FROM deliveries GROUP BY account_id) a
    JOIN nights n ON n.night >= a.first_night
    LEFT JOIN deliveries d ON d.account_id = a.account_id AND d.night = n.night
    QUALIFY d.state IS DISTINCT FROM lag(d.state) OVER (PARTITION BY a.account_id ORDER BY n.night)
)
SELECT account_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY account_id ORDER BY extracted_at) AS valid_to,
       valid_to IS NULL AS is_current, state.*
FROM turns
QUALIFY state IS NOT NULL
