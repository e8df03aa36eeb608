WITH firsts AS (
    SELECT *, CASE WHEN is_deleted THEN [] ELSE [status, amount_cents::VARCHAR] END AS state
    FROM changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY invoice_id, line_no ORDER BY change_id)
)
SELECT invoice_id, line_no, change_id, status, amount_cents, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY invoice_id, line_no ORDER BY change_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM firsts
QUALIFY NOT is_deleted
