WITH means AS (
    SELECT node_id, count(*) FILTER (strategy = 'merge') AS plain_runs,
           avg(rows_updated) FILTER (strategy = 'merge') AS plain_rows,
           avg(slot_ms) FILTER (strategy = 'merge') AS plain_slot_ms,
           avg(slot_ms) FILTER (strategy = 'merge_when_changed') AS aware_slot_ms
    FROM costed_results JOIN runs USING (run_id)
    WHERE status = 'success' AND env = 'prod' AND full_refresh IS NOT TRUE
    GROUP BY node_id
), switched AS (
    SELECT 1 - sum(aware_slot_ms) / nullif(sum(plain_slot_ms), 0) AS saved_share
    FROM means WHERE plain_slot_ms IS NOT NULL AND aware_slot_ms IS NOT NULL
)
SELECT node_id, plain_runs, plain_rows, plain_slot_ms,
       plain_runs * plain_slot_ms * (FROM switched) AS expected_saving_ms
FROM means JOIN project_nodes USING (node_id)
WHERE plain_runs > 0 AND strategy = 'merge'
