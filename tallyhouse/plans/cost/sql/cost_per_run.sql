WITH RECURSIVE main AS (
    SELECT DISTINCT run_id, job_id FROM results SEMI JOIN jobs USING (job_id)
), tree(run_id, job_id) AS (
    FROM main UNION SELECT run_id, j.job_id FROM tree t JOIN job_log j ON j.parent_job_id = t.job_id
)
SELECT run_id, r.project, r.env, (SELECT count(*) FROM main WHERE main.run_id = r.run_id) AS main_jobs,
       count(job_id) AS jobs, coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(slot_ms), 0)::BIGINT AS slot_ms
FROM runs r LEFT JOIN tree USING (run_id) LEFT JOIN jobs USING (job_id)
GROUP BY run_id, r.project, r.env
