WITH verdicts AS (
    SELECT node_id, status, r.ended_at AS since,
           lead(r.ended_at) OVER (PARTITION BY node_id ORDER BY r.ended_at, run_id) AS until
    FROM results r JOIN runs USING (run_id)
    WHERE resource_type = 'test' AND status IN ('pass', 'warn', 'fail') AND r.ended_at IS NOT NULL AND env = 'prod'
), failing AS (
    SELECT table_name, since, until
    FROM verdicts JOIN edges USING (node_id) JOIN project_nodes parent ON parent.node_id = parent_id
    WHERE status = 'fail'
), reads AS (
    SELECT DISTINCT job_id, unnest(referenced_tables) AS table_name, principal, created_at, bytes_billed FROM jobs
    WHERE error_reason IS NULL AND resource_type IS DISTINCT FROM 'test'
)
SELECT table_name, principal, count(*) AS jobs, coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM reads
WHERE EXISTS (FROM failing f
              WHERE f.table_name = reads.table_name AND since <= created_at AND (until IS NULL OR created_at < until))
GROUP BY ALL
