SELECT run_id, node_id, b.started_at::DATE AS run_date, project, env, resource_type, model_name, strategy, status,
       rows_inserted, rows_updated, failures, (epoch_us(r.ended_at) - epoch_us(r.started_at)) // 1000 AS duration_ms
FROM results r JOIN runs b USING (run_id)
WHERE capture
