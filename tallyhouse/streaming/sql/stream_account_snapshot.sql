WITH firsts AS (
    SELECT * FROM deliveries
    QUALIFY [segment] IS DISTINCT FROM lag([segment]) OVER (PARTITION BY account_id ORDER BY night)
)
SELECT account_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY account_id ORDER BY night) AS valid_to,
       valid_to IS NULL AS is_current, segment
FROM firsts
