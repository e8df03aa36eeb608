WITH verdicts AS (
    SELECT node_id, env, run_id, b.started_at, status, failures,
           row_number() OVER history AS n, lead(b.started_at) OVER history AS next_at
    FROM results JOIN runs b USING (run_id)
    WHERE resource_type = 'test' AND status IN ('pass', 'warn', 'fail')
    WINDOW history AS (PARTITION BY node_id, env ORDER BY b.started_at, run_id)
), failing AS (
    SELECT *, n - row_number() OVER (PARTITION BY node_id, env ORDER BY n) AS streak
    FROM verdicts WHERE status <> 'pass'
)
SELECT node_id, first(run_id ORDER BY n) AS first_run_id, env, min(started_at) AS opened_at, count(*) AS results,
       max(failures) AS max_failures, last(next_at ORDER BY n) AS resolved_at
FROM failing
GROUP BY node_id, env, streak
