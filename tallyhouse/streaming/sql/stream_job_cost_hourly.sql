SELECT date_trunc('hour', created_at) AS hour, coalesce(project, '(unlabelled)') AS project,
       coalesce(resource_type, '(unlabelled)') AS resource_type, count(*) AS jobs,
       count(error_reason) AS failed_jobs, coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(slot_ms), 0)::BIGINT AS slot_ms
FROM jobs
GROUP BY ALL
