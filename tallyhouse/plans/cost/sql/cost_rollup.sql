SELECT (3 - grouping(project) - grouping(resource_type) - grouping(model_name))::INT AS level,
       project, resource_type, model_name, count(*) AS jobs, count(DISTINCT principal) AS principals,
       coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed, coalesce(sum(slot_ms), 0)::BIGINT AS slot_ms
FROM (
    SELECT coalesce(project, '(unlabelled)') AS project, coalesce(resource_type, '(unlabelled)') AS resource_type,
           coalesce(model_name, '(unlabelled)') AS model_name, principal, bytes_billed, slot_ms
    FROM jobs
)
GROUP BY ROLLUP (project, resource_type, model_name)
