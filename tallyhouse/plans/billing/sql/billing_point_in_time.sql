SELECT invoice_id, line_no, account_id, amount_cents, d.row_id IS NOT NULL AS found, d.segment AS segment_then
FROM (SELECT *, (SELECT max(night) FROM nights WHERE extracted_at <= changed_at) AS night FROM live_lines)
LEFT JOIN deliveries d USING (account_id, night)
