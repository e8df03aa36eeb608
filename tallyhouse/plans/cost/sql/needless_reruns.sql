WITH idle AS (
    SELECT run_id, node_id AS parent_id FROM results
    WHERE status = 'success' AND rows_inserted = 0 AND rows_updated = 0
), needed AS (
    SELECT run_id, node_id FROM results JOIN edges USING (node_id) ANTI JOIN idle USING (run_id, parent_id)
)
SELECT node_id, count(*) AS reruns, coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(slot_ms), 0)::BIGINT AS slot_ms
FROM costed_results SEMI JOIN edges USING (node_id) ANTI JOIN needed USING (run_id, node_id)
WHERE status <> 'skipped'
GROUP BY node_id
