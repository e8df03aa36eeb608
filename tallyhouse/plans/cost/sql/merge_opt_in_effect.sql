WITH parts AS (
    SELECT job_id AS main_job, job_id, slot_ms FROM jobs UNION SELECT parent_job_id, job_id, slot_ms FROM jobs
), merges AS (
    SELECT node_id, strategy = 'merge' AS plain, rows_updated,
           (SELECT sum(slot_ms) FROM parts WHERE main_job = r.job_id) AS cost
    FROM results r JOIN runs USING (run_id)
    WHERE status = 'success' AND env = 'prod' AND full_refresh IS NOT TRUE
      AND strategy IN ('merge', 'merge_when_changed')
)
SELECT node_id, count(*) FILTER (plain) AS plain_runs, count(*) FILTER (NOT plain) AS aware_runs,
       avg(rows_updated) FILTER (plain) AS plain_rows, avg(rows_updated) FILTER (NOT plain) AS aware_rows,
       avg(cost) FILTER (plain) AS plain_slot_ms, avg(cost) FILTER (NOT plain) AS aware_slot_ms
FROM merges
GROUP BY node_id
HAVING plain_runs > 0 AND aware_runs > 0
