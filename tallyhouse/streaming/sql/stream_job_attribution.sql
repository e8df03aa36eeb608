SELECT run_id, node_id, job_id, r.resource_type, status, bytes_billed, slot_ms
FROM results r JOIN jobs USING (job_id)
