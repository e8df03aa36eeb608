SELECT b.started_at::DATE AS run_date, env, node_id, count(*) AS results,
       count(*) FILTER (status = 'pass') AS passed, count(*) FILTER (status = 'warn') AS warned,
       count(*) FILTER (status = 'fail') AS failed, count(*) FILTER (status = 'error') AS errored,
       count(*) FILTER (status = 'skipped') AS skipped, coalesce(sum(failures), 0)::BIGINT AS failures,
       passed / nullif(passed + warned + failed, 0) AS pass_rate
FROM results JOIN runs b USING (run_id)
WHERE resource_type = 'test'
GROUP BY run_date, env, node_id
