WITH tests AS (
    SELECT node_id, count(*) FILTER (status <> 'skipped') AS executions,
           count(*) FILTER (status IN ('fail', 'warn')) AS catches, unnest(list(DISTINCT job_id)) AS job_id
    FROM results WHERE resource_type = 'test' GROUP BY node_id
)
SELECT node_id, executions, catches, count(j.job_id) AS jobs,
       coalesce(sum(j.bytes_billed), 0)::BIGINT AS bytes_billed, coalesce(sum(slot_ms), 0)::BIGINT AS slot_ms,
       coalesce(sum(j.bytes_billed), 0) / nullif(catches, 0) AS bytes_per_catch
FROM tests t LEFT JOIN jobs j ON j.job_id = t.job_id
GROUP BY node_id, executions, catches
