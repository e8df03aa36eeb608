WITH ranked AS (
    SELECT node_id, run_id, status, b.started_at, status IN ('success', 'pass', 'warn') AS good,
           row_number() OVER (PARTITION BY node_id ORDER BY b.started_at DESC, run_id DESC) AS age
    FROM results JOIN runs b USING (run_id)
    WHERE env = 'prod'
)
SELECT node_id, count(age) AS results, max(run_id) FILTER (age = 1) AS last_run_id,
       max(status) FILTER (age = 1) AS last_status, max(started_at) FILTER (good) AS last_good_at,
       coalesce(min(age) FILTER (good) - 1, count(age)) AS results_since_good
FROM project_nodes LEFT JOIN ranked USING (node_id)
GROUP BY node_id
