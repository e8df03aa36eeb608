SELECT job_date, coalesce(app, '(unlabelled)') AS app, coalesce(project, '(unlabelled)') AS project,
       coalesce(env, '(unlabelled)') AS env, coalesce(resource_type, '(unlabelled)') AS resource_type,
       coalesce(model_name, '(unlabelled)') AS model_name,
       count(*) AS jobs, count(error_reason) AS failed_jobs, count(*) FILTER (cache_hit) AS cached_jobs,
       coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed, coalesce(sum(slot_ms), 0)::BIGINT AS slot_ms
FROM jobs
GROUP BY ALL
