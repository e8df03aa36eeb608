SELECT job_id,
       CASE WHEN run_id IS NOT NULL THEN 'node' WHEN parent_job_id IS NOT NULL THEN 'statement'
            WHEN j.resource_type = 'post_hook' THEN 'hook' WHEN j.model_name IS NOT NULL THEN 'unreported'
            ELSE 'ad_hoc'
       END AS origin,
       run_id, node_id, j.model_name, bytes_billed
FROM jobs j LEFT JOIN results USING (job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY run_id, node_id) = 1
