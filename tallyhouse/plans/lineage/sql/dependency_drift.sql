WITH RECURSIVE own_jobs(node_id, job_id) AS (
    SELECT node_id, job_id FROM project_nodes JOIN jobs USING (project, resource_type, model_name)
    WHERE env = 'prod' AND resource_type IN ('model', 'snapshot')
    UNION SELECT node_id, j.job_id FROM own_jobs o JOIN job_log j ON j.parent_job_id = o.job_id
), used AS (
    SELECT node_id, table_name, count(*) AS jobs, max(created_at) AS last_read_at
    FROM (SELECT job_id, unnest(referenced_tables) AS table_name FROM jobs UNION SELECT job_id, table_name FROM job_reads)
    JOIN own_jobs USING (job_id) JOIN jobs USING (job_id)
    GROUP BY ALL
), declared AS (
    SELECT e.node_id, table_name FROM edges e JOIN project_nodes parent ON parent.node_id = e.parent_id
    UNION SELECT unnest(used_by), table_name FROM project_sources
), one_sided AS (
    SELECT node_id, table_name, 'undeclared' AS drift, jobs, last_read_at
    FROM used ANTI JOIN declared USING (node_id, table_name)
    UNION ALL SELECT node_id, table_name, 'unused', 0, NULL FROM declared ANTI JOIN used USING (node_id, table_name)
)
SELECT * FROM one_sided SEMI JOIN own_jobs USING (node_id) ANTI JOIN project_nodes USING (node_id, table_name)
WHERE table_name IS NOT NULL
