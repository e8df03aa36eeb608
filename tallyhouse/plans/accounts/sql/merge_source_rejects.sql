SELECT * FROM (
    SELECT r.row_id, r.extracted_at, r.account_id,
           CASE WHEN r.account_id IS NULL THEN 'null_key'
                WHEN r.row_id <> w.row_id AND r.state IS DISTINCT FROM w.state THEN 'conflict'
                WHEN r.row_id <> w.row_id THEN 'repeat'
                WHEN copies > 1 THEN 'redelivered'
           END AS reason,
           copies, w.row_id AS winner_row_id
    FROM extract_rows r
    JOIN (SELECT row_id, count(*) AS copies FROM crm_accounts GROUP BY row_id) c ON c.row_id = r.row_id
    LEFT JOIN deliveries w ON w.account_id = r.account_id AND w.extracted_at = r.extracted_at
)
WHERE reason IS NOT NULL
