WITH writes AS (
    SELECT * FROM deliveries
    QUALIFY [city, segment] IS DISTINCT FROM lag([city, segment]) OVER (PARTITION BY account_id ORDER BY night)
)
SELECT account_id, city, segment, score, last_seen_at, extracted_at AS updated_at,
       count(*) OVER (PARTITION BY account_id) - 1 AS rewrites
FROM writes
QUALIFY night = max(night) OVER (PARTITION BY account_id)
