WITH batch AS (
    SELECT * FROM changes WHERE received_at >= TIMESTAMP '2025-03-30'
), stored AS (
    SELECT * FROM changes WHERE received_at < TIMESTAMP '2025-03-30'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY invoice_id, line_no) AND NOT is_deleted
), touched AS (
    SELECT booked_on FROM batch
    UNION SELECT booked_on FROM stored SEMI JOIN batch USING (invoice_id, line_no)
)
SELECT invoice_id, line_no, booked_on, account_id, amount_cents, booked_on IN (FROM touched) AS replaced
FROM live_lines
