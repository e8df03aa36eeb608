WITH RECURSIVE links AS (
    SELECT job_id, parent_job_id, project, model_name, bytes_billed,
           project IS NOT NULL AND model_name IS NOT NULL AS stamped
    FROM jobs
), climb(job_id, at_job, trail) AS (
    SELECT job_id, parent_job_id, [job_id] FROM links WHERE NOT stamped
    UNION ALL
    SELECT c.job_id, l.parent_job_id, list_append(trail, l.job_id)
    FROM climb c JOIN links l ON l.job_id = c.at_job
    WHERE NOT l.stamped AND NOT list_contains(trail, l.job_id)
), sources AS (
    SELECT c.job_id, at_job AS source_job_id, len(trail)::INT AS steps, project, model_name
    FROM climb c JOIN links l ON l.job_id = c.at_job AND l.stamped
)
SELECT job_id, source_job_id, steps, s.project, s.model_name, bytes_billed
FROM links LEFT JOIN sources s USING (job_id)
WHERE NOT stamped AND parent_job_id IS NOT NULL
