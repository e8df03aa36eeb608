WITH days AS (
    SELECT DISTINCT invoice_id, line_no, received_at::DATE AS day,
           max(change_id) OVER (PARTITION BY invoice_id, line_no ORDER BY received_at::DATE) AS change_id
    FROM changes
), writes AS (
    SELECT invoice_id, line_no, day,
           CASE WHEN NOT is_deleted THEN struct_pack(account_id, status, amount_cents, booked_on) END AS stored
    FROM days JOIN changes USING (invoice_id, line_no, change_id)
    QUALIFY stored IS DISTINCT FROM lag(stored) OVER (PARTITION BY invoice_id, line_no ORDER BY day)
)
SELECT invoice_id, line_no, account_id, status, amount_cents, booked_on, max(day) AS updated_on
FROM live_lines JOIN writes USING (invoice_id, line_no)
GROUP BY ALL
