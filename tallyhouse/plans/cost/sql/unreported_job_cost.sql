SELECT project, resource_type, model_name, count(*) AS jobs,
       coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed, coalesce(sum(slot_ms), 0)::BIGINT AS slot_ms,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM jobs ANTI JOIN results USING (job_id)
WHERE model_name IS NOT NULL AND parent_job_id IS NULL
GROUP BY ALL
