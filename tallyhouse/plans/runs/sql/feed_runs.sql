SELECT run_id, project, env, command, b.started_at,
       (epoch_us(b.ended_at) - epoch_us(b.started_at)) // 1000 AS duration_ms,
       count(node_id) AS nodes, count(*) FILTER (status IN ('error', 'fail')) AS failed_nodes,
       count(*) FILTER (status = 'skipped') AS skipped_nodes,
       (coalesce(sum(rows_inserted), 0) + coalesce(sum(rows_updated), 0))::BIGINT AS rows_written,
       CASE WHEN b.ended_at IS NULL THEN 'stopped' WHEN failed_nodes > 0 THEN 'failed' ELSE 'ok' END AS outcome
FROM runs b LEFT JOIN results USING (run_id)
GROUP BY run_id, project, env, command, b.started_at, b.ended_at
