WITH writes AS (
    SELECT * FROM deliveries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY night)
)
SELECT account_id, state.*, min(extracted_at) OVER (PARTITION BY account_id) AS created_at,
       extracted_at AS updated_at
FROM writes
QUALIFY night = max(night) OVER (PARTITION BY account_id)
