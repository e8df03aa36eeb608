SELECT job_id, job_date, app, project, env, resource_type, model_name, error_reason IS NOT NULL AS failed,
       bytes_billed, slot_ms
FROM jobs
