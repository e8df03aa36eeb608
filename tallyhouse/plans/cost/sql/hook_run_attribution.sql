SELECT j.job_id, count(r.run_id) OVER (PARTITION BY j.job_id) AS candidates, r.run_id, r.node_id, bytes_billed
FROM jobs j
LEFT JOIN (SELECT results.*, project, env FROM results JOIN runs USING (run_id)) r
    ON r.project = j.project AND r.env = j.env AND r.model_name = j.model_name
    AND j.created_at BETWEEN r.started_at AND r.ended_at
WHERE j.resource_type = 'post_hook'
QUALIFY row_number() OVER (PARTITION BY j.job_id ORDER BY r.started_at DESC, r.run_id, r.node_id) = 1
