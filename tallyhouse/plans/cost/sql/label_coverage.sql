WITH days AS (
    SELECT job_date,
           concat_ws(',',
               CASE WHEN coalesce(app, '') = '' THEN 'app' END,
               CASE WHEN coalesce(project, '') = '' THEN 'project' END,
               CASE WHEN coalesce(env, '') = '' THEN 'env' END,
               CASE WHEN coalesce(resource_type, '') = '' THEN 'resource_type' END,
               CASE WHEN coalesce(model_name, '') = '' THEN 'model_name' END) AS missing,
           count(*) AS jobs, coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed
    FROM jobs GROUP BY ALL
)
SELECT *, bytes_billed / nullif(sum(bytes_billed) OVER (PARTITION BY job_date), 0) AS bytes_share FROM days
