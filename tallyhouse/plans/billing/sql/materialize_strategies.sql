SELECT strategy, invoice_id, count(*) AS lines, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM (
    SELECT *, unnest(['table', 'view', 'incremental', 'full_refresh']) AS strategy FROM live_lines
    UNION ALL
    SELECT *, 'incremental' FROM lines_at_last_build ANTI JOIN live_lines USING (invoice_id)
)
GROUP BY ALL
